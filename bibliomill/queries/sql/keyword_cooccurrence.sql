WITH terms AS (
    SELECT *, count(*) OVER (PARTITION BY term) AS n
    FROM (
        SELECT DISTINCT ingest_seq, lower(
            regexp_replace(entry, '^[\t-\r\x1C-\x1F\x85\pZ]+|[\t-\r\x1C-\x1F\x85\pZ]+$', '', 'g')
        ) AS term
        FROM (SELECT ingest_seq, unnest(keywords) AS entry FROM publications)
    )
    WHERE term != ''
)
SELECT a.term AS term_a, b.term AS term_b, count(*) AS together, a.n AS count_a, b.n AS count_b,
       count(*) * (SELECT count(DISTINCT ingest_seq) FROM terms) / (a.n * b.n) AS lift
FROM terms a JOIN terms b ON a.ingest_seq = b.ingest_seq AND a.term < b.term
GROUP BY a.term, b.term, a.n, b.n
HAVING count(*) > 1
