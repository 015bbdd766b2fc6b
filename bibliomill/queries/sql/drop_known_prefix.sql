WITH titled AS (
    SELECT ingest_seq, trim(regexp_replace(title, '[\t-\r\x1C-\x1F\x85\pZ]+', ' ', 'g'), ' ') AS title, doi
    FROM raw_publications
)
SELECT ingest_seq, title, doi
FROM (SELECT *, lower(title[1:30]) AS beginning FROM titled)
ANTI JOIN (SELECT lower(title) AS stored FROM publications) ON starts_with(stored, beginning)
