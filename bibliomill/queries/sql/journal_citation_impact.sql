WITH targets AS (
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
received AS (
    SELECT target, year, count(*) AS n FROM links JOIN publications p ON p.ingest_seq = links.source GROUP BY ALL
),
impacts AS (
    SELECT issn, y.year, count(*) AS citable, coalesce(sum(n), 0)::BIGINT AS cites, cites / citable AS impact
    FROM (SELECT DISTINCT year FROM publications) y
    JOIN publications p ON y.year::BIGINT - p.year IN (1, 2) AND issn IS NOT NULL
    LEFT JOIN received r ON r.target = p.ingest_seq AND r.year = y.year
    GROUP BY issn, y.year
)
SELECT *,
       'Q' || (1 + 4 * (SELECT count(*) FROM impacts o WHERE o.year = i.year AND o.impact > i.impact)
                   // (SELECT count(*) FROM impacts o WHERE o.year = i.year)) AS quartile
FROM impacts i
