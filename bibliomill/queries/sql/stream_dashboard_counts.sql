SELECT year, country, keyword, count(*) AS count, avg(citations) AS avg_citations, max(scraped_at) AS last_scraped_at
FROM publications
WHERE year IS NOT NULL AND country IS NOT NULL
GROUP BY ALL
