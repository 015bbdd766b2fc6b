WITH titled AS (
    SELECT ingest_seq, trim(regexp_replace(title, '[\t-\r\x1C-\x1F\x85\pZ]+', ' ', 'g'), ' ') AS title, doi
    FROM raw_publications
)
SELECT ingest_seq, title, CASE WHEN doi != '' THEN doi ELSE 'local:' || md5(title) END AS doi FROM titled
