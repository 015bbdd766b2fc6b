WITH compared AS (
    SELECT institution, country, citations, citations / nullif(avg(citations) OVER peers, 0) AS impact,
           10 * count(*) OVER (peers ORDER BY citations DESC) <= count(*) OVER peers AS is_high
    FROM publications
    WHERE year IS NOT NULL AND country IS NOT NULL AND citations >= 0
    WINDOW peers AS (PARTITION BY keyword, year)
)
SELECT institution, country, count(*) AS publications, sum(citations)::BIGINT AS citations,
       avg(impact) AS mean_relative_impact, count(*) FILTER (is_high) AS highly_cited
FROM compared
WHERE institution IS NOT NULL
GROUP BY ALL
