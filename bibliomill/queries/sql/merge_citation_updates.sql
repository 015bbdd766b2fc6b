WITH sightings AS (
    SELECT ingest_seq, doi,
           try_cast(
               regexp_extract(
                   citations, '^[\t-\r\x1C-\x1F\x85\pZ]*([+-]?[0-9]+)[\t-\r\x1C-\x1F\x85\pZ]*$', 1
               ) AS INTEGER
           ) AS seen
    FROM raw_publications
    WHERE doi != '' AND NOT starts_with(doi, 'local:')
),
updates AS (
    SELECT doi, seen FROM sightings WHERE seen >= 0
    QUALIFY row_number() OVER (PARTITION BY doi ORDER BY ingest_seq DESC) = 1
)
SELECT ingest_seq, doi, p.citations AS old_citations, coalesce(seen, p.citations) AS citations,
       coalesce(seen, p.citations) IS DISTINCT FROM p.citations AS changed
FROM publications p LEFT JOIN updates USING (doi)
