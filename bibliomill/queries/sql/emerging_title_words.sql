WITH counts AS (
    SELECT year, word, count(DISTINCT ingest_seq) AS titles
    FROM (
        SELECT ingest_seq, year, unnest(string_split(lower(title), ' ')) AS word
        FROM publications
        WHERE year IS NOT NULL AND country IS NOT NULL
    )
    WHERE regexp_full_match(word, '[a-z]{4,}')
    GROUP BY ALL
),
rises AS (
    SELECT now.*, coalesce(earlier.titles, 0) AS previous, (now.titles + 1) / (previous + 1) AS rise
    FROM counts now LEFT JOIN counts earlier ON earlier.word = now.word AND earlier.year = now.year::BIGINT - 1
)
SELECT year, row_number() OVER (PARTITION BY year ORDER BY rise DESC, titles DESC, word)::INTEGER AS rank,
       word, titles, previous, rise
FROM rises
WHERE titles >= 5 AND titles > previous
QUALIFY rank <= 10
