SELECT ingest_seq,
       coalesce(p.citations, CASE quartile WHEN 'Q1' THEN 50 + floor(u * 451)
                                           WHEN 'Q2' THEN 20 + floor(u * 81)
                                           ELSE floor(u * 31) END)::INTEGER AS citations,
       coalesce(p.impact_factor, CASE quartile WHEN 'Q1' THEN 300 + floor(v * 701)
                                               WHEN 'Q2' THEN 150 + floor(v * 251)
                                               ELSE 10 + floor(v * 191) END / 100) AS impact_factor,
       p.citations IS NULL AS citations_imputed,
       p.impact_factor IS NULL AS impact_imputed
FROM (
    SELECT *, ('0x' || left(md5('citations:' || ingest_seq), 8))::BIGINT / 4294967296 AS u,
           ('0x' || left(md5('impact:' || ingest_seq), 8))::BIGINT / 4294967296 AS v
    FROM publications
) p
