SELECT year, keyword, count(*) AS row_count, min(ingest_seq) AS first_seq, max(ingest_seq) AS last_seq,
       max(scraped_at) AS last_scraped_at
FROM publications
GROUP BY ALL
