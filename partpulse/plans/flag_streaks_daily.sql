-- Runs of consecutive flagged days per detector and series over the daily backfill range.
-- set periods = date_ord BETWEEN 4744 AND 4990
WITH f AS (
    SELECT 'underperforming' AS detector, mfr_name, part_number, date_ord, confidence_met FROM {{underperforming_days}} AS x
    UNION ALL
    SELECT 'trending', mfr_name, part_number, date_ord, confidence_met FROM {{trending_days}} AS y
), g AS (
    SELECT *, date_ord - ROW_NUMBER() OVER (PARTITION BY detector, mfr_name, part_number ORDER BY date_ord) AS island FROM f
)
SELECT detector, mfr_name, part_number, MIN(date_ord) AS first_date_ord, MAX(date_ord) AS last_date_ord,
       COUNT(*)::INTEGER AS days, COUNT(*) FILTER (WHERE confidence_met)::INTEGER AS confident_days
FROM g GROUP BY detector, mfr_name, part_number, island
