WITH squeezed AS (
    SELECT ingest_seq, authors, quartile,
           trim(regexp_replace(
               COLUMNS(['title', 'abstract', 'year', 'citations', 'latitude', 'longitude']),
               '[\t-\r\x1C-\x1F\x85\pZ]+', ' ', 'g'
           ), ' '),
           -- DuckDB would accept a trailing comma, which JSON does not.
           CASE WHEN NOT regexp_matches(authors, ',\s*\]\s*$') THEN try_cast(authors AS JSON) END AS document
    FROM raw_publications
),
parsed AS (
    SELECT * EXCLUDE (year, citations, latitude, longitude),
           try_cast(regexp_extract(COLUMNS(['year', 'citations']), '^[+-]?[0-9]+$') AS INTEGER),
           try_cast(regexp_extract(
               COLUMNS(['latitude', 'longitude']), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'
           ) AS DOUBLE),
           json_type(document) = 'ARRAY' AND list_has_all(['VARCHAR', 'NULL'], json_type(document, '$[*]')) AS is_list,
           list_transform(
               CASE WHEN is_list THEN json_extract_string(document, '$[*]') WHEN authors != '' THEN [authors] END,
               lambda name: regexp_replace(name, '^[\t-\r\x1C-\x1F\x85\pZ]+|[\t-\r\x1C-\x1F\x85\pZ]+$', '', 'g')
           ) AS names
    FROM squeezed
)
SELECT ingest_seq, title,
       CASE WHEN length(abstract) > 5000 THEN abstract[1:5000] || '...' ELSE abstract END AS abstract,
       CASE WHEN is_list THEN list_filter(names, lambda name: name != '') ELSE names END AS authors,
       year,
       CASE WHEN upper(quartile) IN ('Q1', 'Q2', 'Q3', 'Q4') THEN upper(quartile) END AS quartile,
       coalesce(citations, 0) AS citations,
       CASE WHEN isfinite(latitude) THEN latitude END AS latitude,
       CASE WHEN isfinite(longitude) THEN longitude END AS longitude
FROM parsed
