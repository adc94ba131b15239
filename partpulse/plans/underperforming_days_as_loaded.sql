-- Daily underperforming parts per as-of day from records loaded before that day's 06:00 UTC.
WITH a AS (
    SELECT year, calendar_date, date_ord, week_ord FROM day_calendar WHERE @periods@
),
u0 AS (
    SELECT f.mfr_name, f.part_number, f.clicks, f.loaded_at, c.date_ord, c.week_ord
    FROM part_clicks f JOIN day_calendar c ON f.date_key = c.date_key
    WHERE f.part_number IS NOT NULL AND f.part_number <> '' AND f.mfr_name IS NOT NULL
),
u AS (
    SELECT a.date_ord AS vd, u0.* FROM a JOIN u0 ON u0.loaded_at < timezone('UTC', a.calendar_date + INTERVAL 6 HOUR)
     AND u0.date_ord BETWEEN a.date_ord - 200 AND a.date_ord - 1
),
wk AS (
    SELECT vd, mfr_name, part_number, week_ord, SUM(clicks)::BIGINT AS s FROM u GROUP BY ALL
),
base AS (
    SELECT a.date_ord AS ad, wk.mfr_name, wk.part_number,
           ROUND(AVG(s), 4)::DECIMAL(18,4) AS m,
           ROUND(STDDEV_POP(s), 4)::DECIMAL(18,4) AS sd,
           (COUNT(wk.week_ord) * 100 // 26)::INTEGER AS confidence
    FROM a JOIN wk ON wk.vd = a.date_ord AND wk.week_ord BETWEEN a.week_ord - 26 AND a.week_ord - 1
    GROUP BY ALL
),
bk AS (
    SELECT a.date_ord AS ad, u.mfr_name, u.part_number, (u.date_ord - (a.date_ord - 28)) // 7 AS bucket, SUM(u.clicks)::BIGINT AS s
    FROM a JOIN u ON u.vd = a.date_ord AND u.date_ord BETWEEN a.date_ord - 28 AND a.date_ord - 1
    GROUP BY ALL
),
cur AS (
    SELECT ad, mfr_name, part_number,
           ROUND(AVG(s), 4)::DECIMAL(18,4) AS rm,
           (ARG_MIN(s, bucket) - ARG_MAX(s, bucket))::INTEGER AS dr
    FROM bk GROUP BY ALL
)
SELECT a.year, a.calendar_date, a.date_ord, b.mfr_name, b.part_number,
       b.m AS historic_mean_clicks_per_week, b.sd AS historic_stdev_per_week, b.confidence,
       c.rm AS recent_mean_clicks_per_week, c.dr AS recent_drop_in_clicks,
       b.confidence >= 50 AS confidence_met
FROM a JOIN cur c ON c.ad = a.date_ord
JOIN base b ON b.ad = a.date_ord AND b.mfr_name = c.mfr_name AND b.part_number = c.part_number
WHERE b.m - b.sd > c.rm AND b.mfr_name NOT LIKE '%../%'
