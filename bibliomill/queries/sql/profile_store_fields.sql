WITH cells(source, field, is_null, is_empty, is_placeholder) AS (
    SELECT source, 'title', title IS NULL, title = '', false FROM publications
    UNION ALL SELECT source, 'doi', doi IS NULL, doi = '', starts_with(doi, 'local:') FROM publications
    UNION ALL SELECT source, 'url', url IS NULL, url = '', false FROM publications
    UNION ALL SELECT source, 'abstract', abstract IS NULL, abstract = '', abstract = 'No abstract available'
    FROM publications
    UNION ALL SELECT source, 'keyword', keyword IS NULL, keyword = '', false FROM publications
    UNION ALL SELECT source, 'keywords', keywords IS NULL, keywords = [], false FROM publications
    UNION ALL SELECT source, 'authors', authors IS NULL, authors = [], authors = ['Unknown'] FROM publications
    UNION ALL SELECT source, 'institution', institution IS NULL, institution = '', false FROM publications
    UNION ALL SELECT source, 'year', year IS NULL, false, false FROM publications
    UNION ALL SELECT source, 'journal', journal IS NULL, journal = '', false FROM publications
    UNION ALL SELECT source, 'issn', issn IS NULL, issn = '', false FROM publications
    UNION ALL SELECT source, 'quartile', quartile IS NULL, quartile = '', false FROM publications
    UNION ALL SELECT source, 'citations', citations IS NULL, false, false FROM publications
    UNION ALL SELECT source, 'impact_factor', impact_factor IS NULL, false, false FROM publications
    UNION ALL SELECT source, 'country', country IS NULL, country = '', false FROM publications
    UNION ALL SELECT source, 'city', city IS NULL, city = '', false FROM publications
    UNION ALL SELECT source, 'latitude', latitude IS NULL, false, false FROM publications
    UNION ALL SELECT source, 'longitude', longitude IS NULL, false, false FROM publications
)
SELECT source, field, count(*) AS documents, count(*) FILTER (is_null) AS "nulls", count(*) FILTER (
    is_empty
) AS empties,
       count(*) FILTER (is_placeholder) AS placeholders,
       (documents - "nulls" - empties - placeholders) / documents AS filled_share
FROM cells
GROUP BY source, field
