WITH facts AS (
    SELECT * REPLACE (coalesce(city, 'Inconnu') AS city, coalesce(keyword, 'Non spécifié') AS keyword,
                      coalesce(latitude, 0) AS latitude, coalesce(longitude, 0) AS longitude,
                      list_distinct(
                          list_filter(coalesce(authors, []), lambda name: name NOT IN ('', 'Unknown'))
                      ) AS authors)
    FROM publications
    WHERE year IS NOT NULL AND country IS NOT NULL
)
SELECT year, country, keyword, source, count(*) AS publications, count(*) FILTER (quartile = 'Q1') AS q1_publications,
       sum(citations)::BIGINT AS citations, avg(impact_factor) AS avg_impact_factor
FROM facts
GROUP BY CUBE (year, country, keyword, source)
HAVING count(*) > 0
