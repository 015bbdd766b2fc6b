WITH judged AS (
    SELECT ingest_seq,
           CASE WHEN coalesce(title, '') = '' THEN 'Missing required field: title'
                WHEN coalesce(year, '') = '' THEN 'Missing required field: year'
                WHEN coalesce(source, '') = '' THEN 'Missing required field: source'
                WHEN NOT regexp_full_match(year, '[\t-\r\x1C-\x1F\x85\pZ]*[+-]?[0-9]+[\t-\r\x1C-\x1F\x85\pZ]*')
                THEN 'Year must be a number, got: ' || year
                WHEN NOT regexp_extract(year, '[+-]?[0-9]+')::DOUBLE BETWEEN 1950 AND 2030 THEN 'Invalid year: ' || year
           END AS message
    FROM raw_publications
)
SELECT ingest_seq, message IS NULL AS valid, message FROM judged
