SELECT *
FROM (
    SELECT 'publications' AS origin, title, year, country, city, keyword, source FROM publications
    UNION ALL
    SELECT 'legacy_publications', title,
           try_cast(
               regexp_extract(date_pub, '^[\t-\r\x1C-\x1F\x85\pZ]*([+-]?[0-9]+)[\t-\r\x1C-\x1F\x85\pZ]*$', 1) AS INTEGER
           ),
           country, city, keyword, source
    FROM legacy_publications
)
WHERE year IS NOT NULL AND country IS NOT NULL
