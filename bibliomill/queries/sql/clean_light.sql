WITH stripped AS (
    SELECT ingest_seq, authors AS sent_authors, quartile, citations != '' AS has_citations,
           regexp_replace(
               COLUMNS(['title', 'year', 'citations']), '^[\t-\r\x1C-\x1F\x85\pZ]+|[\t-\r\x1C-\x1F\x85\pZ]+$', '', 'g'
           ),
           -- DuckDB would accept a trailing comma, which JSON does not.
           CASE WHEN NOT regexp_matches(authors, ',\s*\]\s*$') THEN try_cast(authors AS JSON) END AS document
    FROM raw_publications
),
parsed AS (
    SELECT * EXCLUDE (year, citations),
           try_cast(regexp_extract(COLUMNS(['year', 'citations']), '^[+-]?[0-9]+$') AS INTEGER),
           json_type(document) = 'ARRAY' AND list_has_all(['VARCHAR', 'NULL'], json_type(document, '$[*]')) AS is_list,
           list_transform(
               CASE WHEN is_list THEN json_extract_string(document, '$[*]') END,
               lambda name: regexp_replace(name, '^[\t-\r\x1C-\x1F\x85\pZ]+|[\t-\r\x1C-\x1F\x85\pZ]+$', '', 'g')
           ) AS names
    FROM stripped
)
SELECT ingest_seq, title,
       list_filter(names, lambda name: name != '') AS authors,
       CASE WHEN names IS NULL THEN sent_authors END AS authors_text,
       year,
       CASE WHEN upper(quartile) IN ('Q1', 'Q2', 'Q3', 'Q4') THEN upper(quartile) END AS quartile,
       CASE WHEN has_citations THEN coalesce(citations, 0) END AS citations
FROM parsed
