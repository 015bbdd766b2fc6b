WITH mentions AS (
    SELECT ingest_seq, year, keyword, citations, len(team) AS k, unnest(team) AS author
    FROM (
        SELECT *, list_distinct(list_filter(coalesce(authors, []), lambda name: name NOT IN ('', 'Unknown'))) AS team
        FROM publications
    )
)
SELECT a.author AS author_a, b.author AS author_b, count(*) AS joint, sum(1 / (a.k - 1)) AS strength,
       min(a.year) AS first_year, max(a.year) AS last_year
FROM mentions a JOIN mentions b ON a.ingest_seq = b.ingest_seq AND a.author < b.author
GROUP BY ALL
HAVING count(*) > 1
