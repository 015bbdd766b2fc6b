WITH facts AS (
    SELECT * REPLACE (coalesce(city, 'Inconnu') AS city, coalesce(keyword, 'Non spécifié') AS keyword,
                      coalesce(latitude, 0) AS latitude, coalesce(longitude, 0) AS longitude,
                      list_distinct(
                          list_filter(coalesce(authors, []), lambda name: name NOT IN ('', 'Unknown'))
                      ) AS authors)
    FROM publications
    WHERE year IS NOT NULL AND country IS NOT NULL
),
totals AS (
    SELECT keyword, author, count(*) AS publications, sum(coalesce(citations, 0))::BIGINT AS citations
    FROM (
        SELECT keyword, citations, unnest(authors) AS author FROM facts WHERE quartile IN ('Q1', 'Q2') AND year >= 2020
    )
    GROUP BY ALL
)
SELECT keyword,
       row_number() OVER (PARTITION BY keyword ORDER BY citations DESC, publications DESC, author)::INTEGER AS rank,
       author, publications, citations
FROM totals
QUALIFY rank <= 10
