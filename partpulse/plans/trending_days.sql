-- Daily trending parts for every as-of day selected by the periods setting.
WITH a AS (
    SELECT year, calendar_date, date_ord, week_ord FROM day_calendar WHERE @periods@
),
u AS (
    SELECT f.mfr_name, f.part_number, f.clicks, c.date_ord, c.week_ord
    FROM part_clicks f JOIN day_calendar c ON f.date_key = c.date_key
    WHERE f.part_number IS NOT NULL AND f.part_number <> '' AND f.mfr_name IS NOT NULL
),
wk AS (
    SELECT mfr_name, part_number, week_ord, SUM(clicks)::BIGINT AS s FROM u GROUP BY ALL
),
base AS (
    SELECT a.week_ord AS aw, wk.mfr_name, wk.part_number,
           ROUND(AVG(s), 4)::DECIMAL(18,4) AS m,
           ROUND(STDDEV_POP(s), 4)::DECIMAL(18,4) AS sd,
           (COUNT(wk.week_ord) * 100 // 25)::INTEGER AS confidence
    FROM (SELECT DISTINCT week_ord FROM a) a JOIN wk ON wk.week_ord BETWEEN a.week_ord - 26 AND a.week_ord - 2
    GROUP BY ALL
),
cur AS (
    SELECT a.date_ord AS ad, u.mfr_name, u.part_number, SUM(u.clicks)::INTEGER AS t
    FROM a JOIN u ON u.date_ord BETWEEN a.date_ord - 7 AND a.date_ord - 1
    GROUP BY ALL
)
SELECT a.year, a.calendar_date, a.date_ord, b.mfr_name, b.part_number,
       b.m AS historic_mean_clicks, b.sd AS historic_std_dev, b.confidence,
       c.t AS clicks_this_week, (c.t - (b.m + b.sd))::DECIMAL(18,4) AS delta_more_than_one_stddev,
       b.confidence >= 50 AS confidence_met
FROM a JOIN cur c ON c.ad = a.date_ord
JOIN base b ON b.aw = a.week_ord AND b.mfr_name = c.mfr_name AND b.part_number = c.part_number
WHERE c.t - (b.m + b.sd) > 0 AND b.mfr_name NOT LIKE '%../%'
