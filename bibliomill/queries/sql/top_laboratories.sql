SELECT city || ' Research Center' AS laboratory, count(*) AS publications
FROM publications
WHERE year IS NOT NULL AND country IS NOT NULL
GROUP BY city, country
ORDER BY count(*) DESC, city NULLS FIRST, country
LIMIT 20
