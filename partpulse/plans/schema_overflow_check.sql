-- Daily backfill values that decimal(8,4) or int result columns cannot hold.
-- set periods = date_ord BETWEEN 4744 AND 4990
WITH u AS (SELECT * FROM {{underperforming_days}} AS x), t AS (SELECT * FROM {{trending_days}} AS y)
SELECT 'underperforming' AS detector, date_ord, mfr_name, part_number, c AS column_name, v::DECIMAL(38,4) AS value
FROM u, LATERAL (VALUES ('historic_mean_clicks_per_week', historic_mean_clicks_per_week::DECIMAL(38,4)),
                        ('historic_stdev_per_week', historic_stdev_per_week::DECIMAL(38,4)),
                        ('recent_mean_clicks_per_week', recent_mean_clicks_per_week::DECIMAL(38,4))) AS l(c, v)
WHERE abs(v) >= 10000
UNION ALL
SELECT 'trending', date_ord, mfr_name, part_number, c, v::DECIMAL(38,4)
FROM t, LATERAL (VALUES ('historic_mean_clicks', historic_mean_clicks::DECIMAL(38,4)),
                        ('historic_std_dev', historic_std_dev::DECIMAL(38,4)),
                        ('delta_more_than_one_stddev', delta_more_than_one_stddev::DECIMAL(38,4))) AS l(c, v)
WHERE abs(v) >= 10000
