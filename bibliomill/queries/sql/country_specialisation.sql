WITH counts AS (
    SELECT country, keyword, count(*) AS n
    FROM publications
    WHERE year IS NOT NULL AND country IS NOT NULL AND keyword IS NOT NULL
    GROUP BY ALL
)
SELECT country, keyword, n AS count, n / sum(n) OVER (PARTITION BY country) AS share,
       share / (sum(n) OVER (PARTITION BY keyword) / sum(n) OVER ()) AS specialisation
FROM counts
