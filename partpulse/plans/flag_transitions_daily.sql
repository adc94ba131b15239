-- Day-over-day flag changes per detector and series over the daily backfill range.
-- set periods = date_ord BETWEEN 4744 AND 4990
WITH f AS (
    SELECT 'underperforming' AS detector, mfr_name, part_number, date_ord FROM {{underperforming_days}} AS x
    UNION ALL
    SELECT 'trending', mfr_name, part_number, date_ord FROM {{trending_days}} AS y
)
SELECT detector, date_ord, mfr_name, part_number, 'raised' AS change FROM f
WHERE date_ord BETWEEN 4745 AND 4990
  AND NOT EXISTS (SELECT 1 FROM f p WHERE p.detector = f.detector AND p.mfr_name = f.mfr_name AND p.part_number = f.part_number AND p.date_ord = f.date_ord - 1)
UNION ALL
SELECT detector, date_ord + 1, mfr_name, part_number, 'cleared' FROM f
WHERE date_ord + 1 BETWEEN 4745 AND 4990
  AND NOT EXISTS (SELECT 1 FROM f n WHERE n.detector = f.detector AND n.mfr_name = f.mfr_name AND n.part_number = f.part_number AND n.date_ord = f.date_ord + 1)
