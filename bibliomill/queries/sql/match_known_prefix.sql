WITH titled AS (
    SELECT ingest_seq, trim(regexp_replace(title, '[\t-\r\x1C-\x1F\x85\pZ]+', ' ', 'g'), ' ') AS title, doi
    FROM raw_publications
)
SELECT t.ingest_seq, lower(t.title[1:30]) AS prefix, count(p.ingest_seq) > 0 AS known, count(p.ingest_seq) AS matches,
       min(p.ingest_seq) AS stored_seq
FROM (SELECT *, lower(title[1:30]) AS beginning FROM titled WHERE title IS NOT NULL) t
LEFT JOIN (SELECT ingest_seq, lower(title) AS title FROM publications) p ON starts_with(p.title, t.beginning)
GROUP BY t.ingest_seq, t.title
