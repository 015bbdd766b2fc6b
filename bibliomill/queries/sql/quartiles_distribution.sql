SELECT quartile, count(*) AS count
FROM publications
WHERE year IS NOT NULL AND country IS NOT NULL
GROUP BY quartile
ORDER BY quartile NULLS FIRST
