WITH facts AS (
    SELECT * REPLACE (coalesce(city, 'Inconnu') AS city, coalesce(keyword, 'Non spécifié') AS keyword,
                      coalesce(latitude, 0) AS latitude, coalesce(longitude, 0) AS longitude,
                      list_distinct(
                          list_filter(coalesce(authors, []), lambda name: name NOT IN ('', 'Unknown'))
                      ) AS authors)
    FROM publications
    WHERE year IS NOT NULL AND country IS NOT NULL
)
SELECT ingest_seq AS pub_id, title,
       min(ingest_seq) OVER (PARTITION BY year) AS time_id, min(ingest_seq) OVER (PARTITION BY country, city) AS geo_id,
       min(ingest_seq) OVER (PARTITION BY keyword) AS topic_id, min(ingest_seq) OVER (PARTITION BY source) AS source_id,
       1 AS publication_count, quartile, citations, impact_factor
FROM facts
