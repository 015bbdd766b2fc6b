SELECT year, count(*) AS count, avg(citations) AS avg_citations
FROM publications
WHERE year IS NOT NULL AND country IS NOT NULL
GROUP BY year
ORDER BY year
