-- The whole fact at series x calendar week grain.
SELECT mfr_name, part_number, week_ord, SUM(clicks)::BIGINT AS clicks, COUNT(*)::BIGINT AS rows
FROM {{usable_clicks}} AS u GROUP BY ALL
