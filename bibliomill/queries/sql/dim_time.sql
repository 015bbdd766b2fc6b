SELECT min(ingest_seq) AS time_id, year
FROM publications
WHERE year IS NOT NULL AND country IS NOT NULL
GROUP BY 2
