SELECT ingest_seq, rank_year, coalesce(p.quartile, r.quartile) AS quartile,
       coalesce(p.impact_factor, r.impact_factor) AS impact_factor,
       p.quartile IS NULL AND r.quartile IS NOT NULL
           OR p.impact_factor IS NULL AND r.impact_factor IS NOT NULL AS filled
FROM publications p
LEFT JOIN (FROM journal_ranks WHERE quartile IS NOT NULL) r ON r.issn = p.issn AND rank_year <= p.year
QUALIFY row_number() OVER (
    PARTITION BY ingest_seq ORDER BY rank_year DESC, released_at DESC, r.quartile, r.impact_factor DESC NULLS LAST
) = 1
