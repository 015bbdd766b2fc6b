SELECT ingest_seq,
       country IS NOT NULL AND country != '' AND (city IS NULL OR city = '') AS country_without_city,
       authors IS NOT NULL AND len(authors) > 50 AS many_authors,
       abstract IS NULL OR length(abstract) < 50 AS short_abstract
FROM publications
