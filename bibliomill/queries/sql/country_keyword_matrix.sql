SELECT country, keyword, count(*) AS count
FROM publications
WHERE year IS NOT NULL AND country IS NOT NULL
GROUP BY ALL
ORDER BY count DESC, country NULLS FIRST, keyword NULLS FIRST
LIMIT 20
