SELECT title, year, country, city, keyword, source, authors, abstract, doi, url
FROM publications
WHERE year IS NOT NULL AND country IS NOT NULL
