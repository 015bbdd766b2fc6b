SELECT keyword, year,
       row_number() OVER (PARTITION BY keyword, year ORDER BY citations DESC, ingest_seq)::INTEGER AS rank,
       ingest_seq, title, citations
FROM publications
WHERE year IS NOT NULL AND country IS NOT NULL AND citations IS NOT NULL
QUALIFY rank <= 5
