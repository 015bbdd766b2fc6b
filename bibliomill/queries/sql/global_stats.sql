SELECT (SELECT count(*) FROM publications) AS loaded, count(*) AS total, avg(citations) AS avg_citations,
       min(year) AS min_year, max(year) AS max_year
FROM publications
WHERE year IS NOT NULL AND country IS NOT NULL
