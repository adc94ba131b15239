-- Rolling 7-day bucket sums per series in the 28 days before 1998-06-17 (day 4915).
SELECT mfr_name, part_number, ((date_ord - (4915 - 28)) // 7)::INTEGER AS bucket, SUM(clicks)::BIGINT AS clicks, COUNT(*)::BIGINT AS rows
FROM {{usable_clicks}} AS u WHERE date_ord BETWEEN 4915 - 28 AND 4915 - 1 GROUP BY ALL
