WITH facts AS (
    SELECT * REPLACE (coalesce(city, 'Inconnu') AS city, coalesce(keyword, 'Non spécifié') AS keyword,
                      coalesce(latitude, 0) AS latitude, coalesce(longitude, 0) AS longitude,
                      list_distinct(
                          list_filter(coalesce(authors, []), lambda name: name NOT IN ('', 'Unknown'))
                      ) AS authors)
    FROM publications
    WHERE year IS NOT NULL AND country IS NOT NULL
)
SELECT country, city, first(latitude ORDER BY ingest_seq) AS latitude, first(
    longitude ORDER BY ingest_seq
) AS longitude,
       count(*) AS publications, sum(citations)::BIGINT AS citations,
       len(list_distinct(flatten(list(authors)))) AS authors
FROM facts
GROUP BY country, city
