WITH works AS (
    SELECT *, count(*) OVER (PARTITION BY source) AS works
    FROM (
        SELECT DISTINCT source, trim(regexp_replace(title, '[\t-\r\x1C-\x1F\x85\pZ]+', ' ', 'g'), ' ') AS title
        FROM raw_publications
    )
    WHERE source != '' AND title != ''
)
SELECT a.source AS source_a, b.source AS source_b, a.works AS works_a, b.works AS works_b, count(*) AS shared,
       count(*) / (a.works + b.works - count(*)) AS jaccard
FROM works a JOIN works b ON a.title = b.title AND a.source < b.source
GROUP BY a.source, b.source, a.works, b.works
