WITH mentions AS (
    SELECT ingest_seq, year, keyword, citations, len(team) AS k, unnest(team) AS author
    FROM (
        SELECT *, list_distinct(list_filter(coalesce(authors, []), lambda name: name NOT IN ('', 'Unknown'))) AS team
        FROM publications
    )
    WHERE year IS NOT NULL AND country IS NOT NULL
),
ranked AS (
    SELECT *, greatest(coalesce(citations, 0), 0) AS cited,
           row_number() OVER (PARTITION BY author ORDER BY citations DESC NULLS LAST) AS place,
           count(keyword) OVER (PARTITION BY author, keyword) AS on_topic
    FROM mentions
)
SELECT author, count(*) AS publications, sum(1 / k) AS fractional, min(year) AS first_year, max(year) AS last_year,
       sum(cited)::BIGINT AS citations, (count(*) FILTER (cited >= place))::INTEGER AS h_index,
       first(keyword ORDER BY on_topic DESC, keyword) AS main_keyword
FROM ranked
GROUP BY author
