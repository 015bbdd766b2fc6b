WITH counts AS (
    SELECT keyword, year, count(*) AS n
    FROM publications
    WHERE year IS NOT NULL AND country IS NOT NULL AND keyword IS NOT NULL
    GROUP BY ALL
),
series AS (
    SELECT keyword, year, coalesce(n, 0) AS n
    FROM (SELECT DISTINCT keyword FROM counts WHERE year BETWEEN 2015 AND 2025)
    CROSS JOIN range(2015, 2026) AS years(year)
    LEFT JOIN counts USING (keyword, year)
)
SELECT keyword, sum(n)::BIGINT AS publications, round(regr_slope(n, year), 6) AS slope,
       round(greatest(0, regr_intercept(n, year - 2026)), 6) AS forecast
FROM series
GROUP BY keyword
