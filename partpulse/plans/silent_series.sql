-- Well-covered series with no usable row in days 4887..4914.
WITH u AS (SELECT * FROM {{usable_clicks}} AS x WHERE mfr_name IS NOT NULL),
b AS (SELECT * FROM {{baseline_stats}} AS y WHERE mfr_name IS NOT NULL AND confidence_a >= 50)
SELECT b.mfr_name, b.part_number, b.mean_a AS historic_mean_clicks_per_week, b.sd_a AS historic_stdev_per_week,
       b.confidence_a AS confidence,
       (SELECT MAX(calendar_date) FROM u WHERE u.mfr_name = b.mfr_name AND u.part_number = b.part_number AND u.date_ord < 4887) AS last_active_date
FROM b
WHERE NOT EXISTS (SELECT 1 FROM u WHERE u.mfr_name = b.mfr_name AND u.part_number = b.part_number AND u.date_ord BETWEEN 4887 AND 4914)
