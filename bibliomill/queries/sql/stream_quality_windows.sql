WITH judged AS (
    SELECT *,
           CASE WHEN coalesce(title, '') = '' THEN 'missing_title'
                WHEN coalesce(source, '') = '' THEN 'missing_source'
                WHEN length(title) < 5 THEN 'short_title'
                WHEN coalesce(year, '') = '' THEN NULL
                WHEN NOT regexp_full_match(year, '[\t-\r\x1C-\x1F\x85\pZ]*[+-]?[0-9]+[\t-\r\x1C-\x1F\x85\pZ]*')
                THEN 'year_not_integer'
                WHEN NOT regexp_extract(year, '[+-]?[0-9]+')::DOUBLE BETWEEN 1950 AND 2030 THEN 'year_out_of_range'
           END AS reject_reason
    FROM raw_publications
)
SELECT collector, date_trunc('hour', coalesce(fetched_at, received_at)) AS window_start, count(*) AS records,
       count(reject_reason) AS invalid, count(*) FILTER (country IS NULL OR country = '') AS without_country,
       count(*) FILTER (received_at > fetched_at + INTERVAL 24 HOURS) AS late
FROM judged
GROUP BY ALL
