WITH titled AS (
    SELECT ingest_seq, trim(regexp_replace(title, '[\t-\r\x1C-\x1F\x85\pZ]+', ' ', 'g'), ' ') AS title, doi
    FROM raw_publications
),
matched AS (
    SELECT ingest_seq,
           CASE WHEN doi != '' AND NOT starts_with(doi, 'local:')
                THEN (SELECT min(p.ingest_seq) FROM publications p WHERE p.doi = t.doi) END AS by_doi,
           (SELECT min(p.ingest_seq) FROM publications p WHERE p.title = t.title) AS by_title
    FROM titled t
)
SELECT ingest_seq, CASE WHEN by_doi IS NOT NULL THEN 'doi' WHEN by_title IS NOT NULL THEN 'title' END AS known_by,
       coalesce(by_doi, by_title) AS stored_seq
FROM matched
