-- The weekly detectors on whole manufacturers, each flagged week split over the parts, for the weeks of the periods setting.
-- set periods = week_ord BETWEEN 417 AND 451
WITH a AS (SELECT DISTINCT week_ord AS aw FROM day_calendar WHERE @periods@),
det(detector, newest, oldest_recent) AS (VALUES ('underperforming', 1, 4), ('trending', 2, 1)),
u AS (
    SELECT f.mfr_name, f.part_number, c.week_ord, SUM(f.clicks)::BIGINT AS s
    FROM part_clicks f JOIN day_calendar c ON f.date_key = c.date_key
    WHERE f.part_number <> '' AND f.mfr_name IS NOT NULL
    GROUP BY ALL
),
m AS (SELECT mfr_name, week_ord, SUM(s)::BIGINT AS s FROM u GROUP BY ALL),
judged AS (
    SELECT detector, newest, oldest_recent, aw, mfr_name,
           COUNT(s) FILTER (week_ord <= aw - newest) AS base_weeks,
           COUNT(s) FILTER (week_ord >= aw - oldest_recent) AS recent_weeks,
           ROUND(AVG(s) FILTER (week_ord <= aw - newest), 4)::DECIMAL(18,4) AS mean,
           ROUND(STDDEV_POP(s) FILTER (week_ord <= aw - newest), 4)::DECIMAL(18,4) AS sd,
           ROUND(AVG(s) FILTER (week_ord >= aw - oldest_recent), 4)::DECIMAL(18,4) AS recent
    FROM a, det, m
    WHERE week_ord BETWEEN aw - 26 AND aw - 1 AND (detector = 'underperforming' OR mfr_name NOT LIKE '%../%')
    GROUP BY ALL
),
moved AS (
    SELECT * FROM judged WHERE CASE detector WHEN 'trending' THEN recent > mean + sd ELSE recent < mean - sd END
),
parts AS (
    SELECT detector, aw, v.mfr_name, part_number, recent - mean AS manufacturer_change,
           ROUND(COALESCE(SUM(s) FILTER (week_ord <= aw - newest), 0) / base_weeks, 4)::DECIMAL(18,4) AS historic_clicks,
           ROUND(COALESCE(SUM(s) FILTER (week_ord >= aw - oldest_recent), 0) / recent_weeks, 4)::DECIMAL(18,4) AS recent_clicks
    FROM moved v JOIN u ON u.mfr_name = v.mfr_name AND week_ord BETWEEN aw - 26 AND aw - 1
    GROUP BY detector, aw, v.mfr_name, part_number, recent, mean, base_weeks, recent_weeks
)
SELECT detector, aw AS week_ord, mfr_name, part_number, manufacturer_change::DECIMAL(18,4) AS manufacturer_change, historic_clicks, recent_clicks,
       (recent_clicks - historic_clicks)::DECIMAL(18,4) AS part_change,
       (ROW_NUMBER() OVER (PARTITION BY detector, aw, mfr_name ORDER BY SIGN(manufacturer_change) * (recent_clicks - historic_clicks) DESC, part_number))::INT AS driver_rank
FROM parts
