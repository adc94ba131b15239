-- Daily flags that differ between the as-loaded results and the results on the complete fact.
-- set periods = date_ord BETWEEN 4744 AND 4990
WITH ua AS (SELECT * FROM {{underperforming_days_as_loaded}} AS x), uf AS (SELECT * FROM {{underperforming_days}} AS y),
ta AS (SELECT * FROM {{trending_days_as_loaded}} AS z), tf AS (SELECT * FROM {{trending_days}} AS q)
SELECT 'underperforming' AS detector, COALESCE(a.date_ord, f.date_ord) AS date_ord, COALESCE(a.mfr_name, f.mfr_name) AS mfr_name,
       COALESCE(a.part_number, f.part_number) AS part_number,
       CASE WHEN a.date_ord IS NULL THEN 'added' WHEN f.date_ord IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM ua a FULL JOIN uf f ON a.date_ord = f.date_ord AND a.mfr_name = f.mfr_name AND a.part_number = f.part_number
WHERE a.date_ord IS NULL OR f.date_ord IS NULL
   OR (a.historic_mean_clicks_per_week, a.historic_stdev_per_week, a.confidence, a.recent_mean_clicks_per_week, a.recent_drop_in_clicks, a.confidence_met)
      IS DISTINCT FROM (f.historic_mean_clicks_per_week, f.historic_stdev_per_week, f.confidence, f.recent_mean_clicks_per_week, f.recent_drop_in_clicks, f.confidence_met)
UNION ALL
SELECT 'trending', COALESCE(a.date_ord, f.date_ord), COALESCE(a.mfr_name, f.mfr_name), COALESCE(a.part_number, f.part_number),
       CASE WHEN a.date_ord IS NULL THEN 'added' WHEN f.date_ord IS NULL THEN 'removed' ELSE 'changed' END
FROM ta a FULL JOIN tf f ON a.date_ord = f.date_ord AND a.mfr_name = f.mfr_name AND a.part_number = f.part_number
WHERE a.date_ord IS NULL OR f.date_ord IS NULL
   OR (a.historic_mean_clicks, a.historic_std_dev, a.confidence, a.clicks_this_week, a.delta_more_than_one_stddev, a.confidence_met)
      IS DISTINCT FROM (f.historic_mean_clicks, f.historic_std_dev, f.confidence, f.clicks_this_week, f.delta_more_than_one_stddev, f.confidence_met)
