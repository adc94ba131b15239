-- Baseline coverage levels at 1998-06-17 and how many series at each were flagged underperforming.
-- set periods = calendar_date = DATE '1998-06-17'
WITH b AS (SELECT * FROM {{baseline_stats}} AS x WHERE mfr_name IS NOT NULL),
f AS (SELECT mfr_name, part_number FROM {{underperforming_days}} AS y)
SELECT b.confidence_a AS confidence, COUNT(*)::BIGINT AS series, COUNT(f.mfr_name)::BIGINT AS flagged, b.confidence_a >= 50 AS confident
FROM b LEFT JOIN f ON b.mfr_name = f.mfr_name AND b.part_number = f.part_number
GROUP BY b.confidence_a
