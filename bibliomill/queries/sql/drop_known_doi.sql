WITH titled AS (
    SELECT ingest_seq, trim(regexp_replace(title, '[\t-\r\x1C-\x1F\x85\pZ]+', ' ', 'g'), ' ') AS title, doi
    FROM raw_publications
)
SELECT * FROM titled ANTI JOIN (FROM publications WHERE doi != '' AND NOT starts_with(doi, 'local:')) USING (doi)
