-- History behind each series over the whole fact.
WITH u AS (SELECT * FROM {{usable_clicks}} AS x),
wk AS (SELECT mfr_name, part_number, week_ord, SUM(clicks) AS s FROM u GROUP BY ALL)
SELECT mfr_name, part_number, MIN(calendar_date) AS first_date, MAX(calendar_date) AS last_date,
       COUNT(DISTINCT date_ord)::BIGINT AS days, COUNT(DISTINCT week_ord)::BIGINT AS weeks,
       COUNT(*)::BIGINT AS rows, SUM(clicks)::BIGINT AS clicks,
       (SELECT MAX(s) FROM wk WHERE wk.mfr_name IS NOT DISTINCT FROM u.mfr_name AND wk.part_number = u.part_number)::BIGINT AS max_week_clicks
FROM u GROUP BY ALL
