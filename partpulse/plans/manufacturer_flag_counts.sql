-- Flagged parts per day and manufacturer over the daily backfill range.
-- set periods = date_ord BETWEEN 4744 AND 4990
WITH f AS (
    SELECT 'u' AS d, date_ord, mfr_name, confidence_met FROM {{underperforming_days}} AS x
    UNION ALL
    SELECT 't' AS d, date_ord, mfr_name, confidence_met FROM {{trending_days}} AS y
)
SELECT date_ord, mfr_name,
       COUNT(*) FILTER (WHERE d = 'u')::BIGINT AS underperforming_parts,
       COUNT(*) FILTER (WHERE d = 't')::BIGINT AS trending_parts,
       COUNT(*) FILTER (WHERE d = 'u' AND confidence_met)::BIGINT AS confident_underperforming,
       COUNT(*) FILTER (WHERE d = 't' AND confidence_met)::BIGINT AS confident_trending
FROM f GROUP BY date_ord, mfr_name
