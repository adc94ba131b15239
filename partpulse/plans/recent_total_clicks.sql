-- Clicks in days 4908..4914 and in week 440, per series.
SELECT mfr_name, part_number,
       SUM(clicks) FILTER (WHERE date_ord BETWEEN 4908 AND 4914)::BIGINT AS clicks_7_days,
       SUM(clicks) FILTER (WHERE week_ord = 440)::BIGINT AS clicks_last_week
FROM {{usable_clicks}} AS u WHERE date_ord BETWEEN 4908 AND 4914 OR week_ord = 440 GROUP BY ALL
