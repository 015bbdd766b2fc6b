WITH RECURSIVE targets AS (
    SELECT translate(
        doi, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS cited, min(ingest_seq) AS target
    FROM publications
    WHERE NOT starts_with(doi, 'local:')
    GROUP BY ALL
),
entries AS (
    SELECT DISTINCT source, translate(entry, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS cited
    FROM (SELECT ingest_seq AS source, unnest(cited_dois) AS entry FROM publications)
),
links AS (SELECT DISTINCT source, target FROM entries JOIN targets USING (cited) WHERE source != target),
nodes AS (
    SELECT ingest_seq, count(target) AS outgoing, count(*) OVER () AS n
    FROM publications p LEFT JOIN links ON links.source = p.ingest_seq
    GROUP BY ingest_seq
),
scores(step, ingest_seq, outgoing, n, score) AS (
    SELECT 0, *, 1 / n FROM nodes
    UNION ALL
    SELECT step + 1, ingest_seq, outgoing, n,
           0.15 / n + 0.85 * (coalesce(received, 0) + sum(if(outgoing = 0, score, 0)) OVER () / n)
    FROM scores
    LEFT JOIN (
        SELECT target, sum(score / outgoing) AS received FROM scores JOIN links ON source = ingest_seq GROUP BY target
    ) ON target = ingest_seq
    WHERE step < 20
)
SELECT ingest_seq, score FROM scores WHERE step = 20
