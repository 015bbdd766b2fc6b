WITH base AS (SELECT * FROM publications WHERE year IS NOT NULL AND country IS NOT NULL),
words AS (
    FROM (SELECT unnest(string_split(lower(title), ' ')) AS word FROM base) WHERE regexp_full_match(word, '[a-z]{4,}')
),
names AS (SELECT unnest(authors) AS author FROM base),
sizes(dataset, row_count, total) AS (
    SELECT 'publications_by_year', count(*), sum(n)
    FROM (SELECT count(*) AS n FROM base GROUP BY year)
    UNION ALL
    SELECT 'publications_by_country', count(*), sum(n)
    FROM (SELECT count(*) AS n FROM base GROUP BY country ORDER BY n DESC LIMIT 10)
    UNION ALL
    SELECT 'publications_by_keyword', count(*), sum(n)
    FROM (SELECT count(*) AS n FROM base GROUP BY keyword)
    UNION ALL
    SELECT 'publications_by_city', count(*), sum(n)
    FROM (SELECT count(*) AS n FROM base GROUP BY city, country ORDER BY n DESC LIMIT 10)
    UNION ALL
    SELECT 'country_keyword_matrix', count(*), sum(n)
    FROM (SELECT count(*) AS n FROM base GROUP BY country, keyword ORDER BY n DESC LIMIT 20)
    UNION ALL
    SELECT 'temporal_evolution', count(*), sum(n)
    FROM (SELECT count(*) AS n FROM base GROUP BY year, keyword)
    UNION ALL
    SELECT 'quartiles_distribution', count(*), sum(n)
    FROM (SELECT count(*) AS n FROM base GROUP BY quartile)
    UNION ALL
    SELECT 'top_laboratories', count(*), sum(n)
    FROM (SELECT count(*) AS n FROM base GROUP BY city, country ORDER BY n DESC LIMIT 20)
    UNION ALL
    SELECT 'top_keywords', count(*), sum(n)
    FROM (SELECT count(*) AS n FROM words GROUP BY word ORDER BY n DESC LIMIT 50)
    UNION ALL
    SELECT 'top_authors', count(*), sum(n)
    FROM (SELECT count(*) AS n FROM names GROUP BY author ORDER BY n DESC LIMIT 20)
    UNION ALL
    SELECT 'global_data', count(*), count(*) FROM base
)
SELECT dataset, row_count, coalesce(total, 0)::BIGINT AS total FROM sizes
