SELECT min(ingest_seq) AS topic_id, coalesce(keyword, 'Non spécifié') AS keyword
FROM publications
WHERE year IS NOT NULL AND country IS NOT NULL
GROUP BY 2
