WITH texts AS (
    SELECT ingest_seq,
           regexp_extract_all(lower(concat_ws(' ', title, nullif(abstract, 'No abstract available'))), '[\p{L}\p{N}]+')
               AS words
    FROM publications
), postings AS (
    SELECT ingest_seq, length, word, count(*) AS f, count(*) OVER (PARTITION BY word) AS d
    FROM (SELECT ingest_seq, len(words) AS length, unnest(words) AS word FROM texts)
    GROUP BY ingest_seq, length, word
), searches AS (
    SELECT DISTINCT list_sort(list_distinct(regexp_extract_all(lower(entry), '[\p{L}\p{N}]+'))) AS words
    FROM (SELECT unnest(keywords) AS entry FROM publications)
), scores AS (
    SELECT search, ingest_seq,
           sum(ln(1 + ((SELECT count(*) FROM texts) - d + 0.5) / (d + 0.5)) * 2.2 * f
               / (f + 1.2 * (0.25 + 0.75 * length / (SELECT avg(len(words)) FROM texts)))) AS score
    FROM (SELECT array_to_string(words, ' ') AS search, unnest(words) AS word FROM searches)
    JOIN postings USING (word)
    GROUP BY search, ingest_seq
)
SELECT search, row_number() OVER (PARTITION BY search ORDER BY round(score, 6) DESC, ingest_seq)::INTEGER AS rank,
       ingest_seq, score
FROM scores
QUALIFY rank <= 10
