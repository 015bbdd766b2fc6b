SELECT author, count(*) AS publications
FROM (SELECT unnest(authors) AS author FROM publications WHERE year IS NOT NULL AND country IS NOT NULL)
GROUP BY author
ORDER BY publications DESC, author NULLS FIRST
LIMIT 20
