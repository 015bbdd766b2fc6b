WITH numbered AS (SELECT *, row_number() OVER (ORDER BY location_id) - 1 AS number FROM locations)
SELECT ingest_seq, country, city, latitude, longitude, affiliation, institution, false AS location_imputed
FROM publications
WHERE country IS NOT NULL
UNION ALL
SELECT ingest_seq, l.country, l.city, l.latitude, l.longitude, l.affiliation, l.institution, true
FROM publications p
JOIN numbered l
  ON number = floor(
      ('0x' || left(md5('location:' || ingest_seq), 8))::BIGINT / 4294967296 * (SELECT count(*) FROM locations)
  )
WHERE p.country IS NULL
