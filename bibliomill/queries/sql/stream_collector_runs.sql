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
),
marked AS (
    SELECT *, received_at > lag(received_at) OVER (PARTITION BY collector ORDER BY received_at) + INTERVAL 30 MINUTES
              AS after_pause
    FROM judged
)
SELECT collector, min(received_at) AS started_at, max(received_at) AS ended_at, count(*) AS records,
       count(reject_reason) AS invalid
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY collector ORDER BY received_at) AS run FROM marked)
GROUP BY collector, run
