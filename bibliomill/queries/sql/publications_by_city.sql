SELECT city, country, count(*) AS count
FROM publications
WHERE year IS NOT NULL AND country IS NOT NULL
GROUP BY ALL
ORDER BY count DESC, city NULLS FIRST, country NULLS FIRST
LIMIT 10
