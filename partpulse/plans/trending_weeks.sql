-- Weekly trending parts for every week selected by the weeks setting, each anchored on itself.
WITH a AS (
    SELECT week_ord, arg_min(year, calendar_date) AS year, arg_min(week_desc, calendar_date) AS week_desc
    FROM day_calendar WHERE @weeks@ GROUP BY week_ord
),
wk AS (
    SELECT f.mfr_name, f.part_number, c.week_ord, SUM(f.clicks)::BIGINT AS s
    FROM part_clicks f JOIN day_calendar c ON f.date_key = c.date_key
    WHERE f.part_number IS NOT NULL AND f.part_number <> '' AND f.mfr_name IS NOT NULL
    GROUP BY ALL
),
base AS (
    SELECT a.week_ord AS aw, mfr_name, part_number,
           ROUND(AVG(s), 4)::DECIMAL(18,4) AS m,
           ROUND(STDDEV_POP(s), 4)::DECIMAL(18,4) AS sd,
           (COUNT(wk.week_ord) * 100 // 25)::INTEGER AS confidence
    FROM a JOIN wk ON wk.week_ord BETWEEN a.week_ord - 26 AND a.week_ord - 2
    GROUP BY ALL
),
cur AS (
    SELECT a.week_ord AS aw, mfr_name, part_number, SUM(s)::INTEGER AS t
    FROM a JOIN wk ON wk.week_ord = a.week_ord - 1
    GROUP BY ALL
)
SELECT a.year, a.week_desc, a.week_ord, b.mfr_name, b.part_number,
       b.m AS historic_mean_clicks, b.sd AS historic_std_dev, b.confidence,
       c.t AS clicks_this_week, (c.t - (b.m + b.sd))::DECIMAL(18,4) AS delta_more_than_one_stddev,
       b.confidence >= 50 AS confidence_met
FROM a JOIN cur c ON c.aw = a.week_ord
JOIN base b ON b.aw = a.week_ord AND b.mfr_name = c.mfr_name AND b.part_number = c.part_number
WHERE c.t - (b.m + b.sd) > 0 AND b.mfr_name NOT LIKE '%../%'
