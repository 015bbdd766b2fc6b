SELECT word, count(*) AS count
FROM (
    SELECT unnest(string_split(lower(title), ' ')) AS word FROM publications
    WHERE year IS NOT NULL AND country IS NOT NULL
)
WHERE regexp_full_match(word, '[a-z]{4,}')
GROUP BY word
ORDER BY count DESC, word
LIMIT 50
