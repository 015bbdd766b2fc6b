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
teams AS (
    SELECT ingest_seq, list_distinct(
        list_filter(coalesce(authors, []), lambda name: name NOT IN ('', 'Unknown'))
    ) AS team
    FROM publications
),
own_links AS (
    SELECT target
    FROM links JOIN teams a ON a.ingest_seq = source JOIN teams b ON b.ingest_seq = target
    WHERE len(list_intersect(a.team, b.team)) > 0
)
SELECT ingest_seq,
       (SELECT count(*) FROM links l WHERE l.source = ingest_seq) AS cites,
       (SELECT count(*) FROM entries e ANTI JOIN targets USING (cited) WHERE e.source = ingest_seq AND cited != '')
           AS unresolved,
       (SELECT count(*) FROM links WHERE target = ingest_seq) AS cited_by,
       (SELECT count(*) FROM own_links WHERE target = ingest_seq) AS self_cited_by
FROM publications
