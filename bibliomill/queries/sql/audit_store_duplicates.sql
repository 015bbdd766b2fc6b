SELECT key_kind, key_value, count(*) AS copies, count(DISTINCT source) AS sources, min(ingest_seq) AS first_seq,
       max(ingest_seq) AS last_seq
FROM (
    SELECT 'title' AS key_kind, title AS key_value, source, ingest_seq FROM publications
    UNION ALL
    SELECT 'doi', doi, source, ingest_seq FROM publications WHERE NOT starts_with(doi, 'local:')
)
GROUP BY ALL
HAVING count(*) > 1
