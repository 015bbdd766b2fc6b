WITH facts AS (
    SELECT * REPLACE (coalesce(city, 'Inconnu') AS city, coalesce(keyword, 'Non spécifié') AS keyword,
                      coalesce(latitude, 0) AS latitude, coalesce(longitude, 0) AS longitude,
                      list_distinct(
                          list_filter(coalesce(authors, []), lambda name: name NOT IN ('', 'Unknown'))
                      ) AS authors)
    FROM publications
    WHERE year IS NOT NULL AND country IS NOT NULL
)
SELECT ingest_seq AS geo_id, country, city, latitude, longitude
FROM facts
QUALIFY row_number() OVER (PARTITION BY country, city ORDER BY ingest_seq) = 1
