SELECT year, keyword, count(*) AS count
FROM publications
WHERE year IS NOT NULL AND country IS NOT NULL
GROUP BY ALL
ORDER BY year, keyword NULLS FIRST
