-- Weekly click totals and active parts per manufacturer.
SELECT mfr_name, week_ord, SUM(clicks)::BIGINT AS clicks, COUNT(DISTINCT part_number)::BIGINT AS parts, COUNT(*)::BIGINT AS rows
FROM {{usable_clicks}} AS u GROUP BY ALL
