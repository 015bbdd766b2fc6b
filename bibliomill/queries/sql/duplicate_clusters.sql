WITH RECURSIVE titled AS (
    SELECT ingest_seq, trim(regexp_replace(title, '[\t-\r\x1C-\x1F\x85\pZ]+', ' ', 'g'), ' ') AS title, doi
    FROM raw_publications
),
links AS (
    SELECT a.ingest_seq AS a, b.ingest_seq AS b FROM titled a JOIN titled b USING (title) WHERE title != ''
    UNION
    SELECT a.ingest_seq, b.ingest_seq FROM titled a JOIN titled b USING (doi)
    WHERE doi != '' AND NOT starts_with(doi, 'local:')
),
reached(ingest_seq, origin) AS (
    SELECT ingest_seq, ingest_seq FROM titled
    UNION
    SELECT b, origin FROM reached JOIN links ON a = ingest_seq WHERE origin < b
)
SELECT ingest_seq, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached
GROUP BY ingest_seq
