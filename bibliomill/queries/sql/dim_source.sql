SELECT min(ingest_seq) AS source_id, source
FROM publications
WHERE year IS NOT NULL AND country IS NOT NULL
GROUP BY 2
