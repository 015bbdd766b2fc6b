WITH distances AS (
    SELECT ingest_seq, location_id, l.country, l.city,
           2 * 6371 * asin(sqrt(least(1, sin(radians(l.latitude - p.latitude) / 2) ^ 2
               + cos(radians(p.latitude)) * cos(radians(l.latitude)) * sin(radians(l.longitude - p.longitude) / 2) ^ 2
           ))) AS km
    FROM publications p, locations l
    WHERE p.country IS NULL AND p.latitude BETWEEN -90 AND 90 AND p.longitude BETWEEN -180 AND 180
      AND NOT (p.latitude = 0 AND p.longitude = 0)
)
SELECT ingest_seq, location_id, round(km, 1) AS distance_km, CASE WHEN distance_km <= 100 THEN country END AS country,
       CASE WHEN distance_km <= 100 THEN city END AS city
FROM distances
QUALIFY row_number() OVER (PARTITION BY ingest_seq ORDER BY km, location_id) = 1
