WITH counts AS (
    SELECT keyword, year, count(*) AS n
    FROM publications
    WHERE year IS NOT NULL AND country IS NOT NULL AND keyword IS NOT NULL
    GROUP BY ALL
),
grid AS (FROM (SELECT DISTINCT keyword FROM counts), (SELECT year, sum(n) AS total FROM counts GROUP BY year))
SELECT g.keyword, g.year, coalesce(now.n, 0) AS count, coalesce(now.n, 0) / total AS share,
       coalesce(now.n, 0) / earlier.n - 1 AS growth,
       sum(coalesce(now.n, 0)) OVER (PARTITION BY g.keyword ORDER BY g.year)::BIGINT AS cumulative
FROM grid g
LEFT JOIN counts now ON now.keyword = g.keyword AND now.year = g.year
LEFT JOIN counts earlier ON earlier.keyword = g.keyword AND earlier.year = g.year::BIGINT - 1
