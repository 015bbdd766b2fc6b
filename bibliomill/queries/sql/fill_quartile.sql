SELECT ingest_seq,
       coalesce(quartile, CASE WHEN u < 0.3 THEN 'Q1' WHEN u < 0.685 THEN 'Q2' WHEN u < 0.92125 THEN 'Q3' ELSE 'Q4' END)
           AS report_quartile,
       coalesce(quartile, CASE WHEN u < 2 / 6 THEN 'Q1' WHEN u < 4 / 6 THEN 'Q2' WHEN u < 5 / 6 THEN 'Q3' ELSE 'Q4' END)
           AS warehouse_quartile,
       quartile IS NULL AS quartile_imputed
FROM (SELECT *, ('0x' || left(md5('quartile:' || ingest_seq), 8))::BIGINT / 4294967296 AS u FROM publications)
