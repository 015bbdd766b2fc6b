SELECT *,
       try_cast(
           regexp_extract(date_pub, '^[\t-\r\x1C-\x1F\x85\pZ]*([+-]?[0-9]+)[\t-\r\x1C-\x1F\x85\pZ]*$', 1) AS INTEGER
       ) AS year
FROM legacy_publications
