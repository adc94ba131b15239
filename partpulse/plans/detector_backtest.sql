-- Hits of both daily detectors over the as-of days selected by the periods setting, by band width.
-- set periods = date_ord BETWEEN 4744 AND 4990
WITH a AS (SELECT date_ord AS ad, week_ord AS aw FROM day_calendar WHERE @periods@),
u AS (
    SELECT f.mfr_name, f.part_number, f.clicks, c.date_ord, c.week_ord
    FROM part_clicks f JOIN day_calendar c ON f.date_key = c.date_key
    WHERE f.part_number <> '' AND f.mfr_name NOT LIKE '%../%'
),
d AS (SELECT mfr_name, part_number, date_ord, SUM(clicks)::BIGINT AS s FROM u GROUP BY ALL),
wk AS (SELECT mfr_name, part_number, week_ord, SUM(clicks)::BIGINT AS s FROM u GROUP BY ALL),
base AS (
    SELECT det.detector, w.aw, mfr_name, part_number, ROUND(AVG(s), 4)::DECIMAL(18,4) AS m,
           ROUND(STDDEV_POP(s), 4)::DECIMAL(18,4) AS sd, COUNT(*) * 100 // det.weeks >= 50 AS confidence_met
    FROM (SELECT DISTINCT aw FROM a) w, (VALUES ('underperforming', 1, 26), ('trending', 2, 25)) det(detector, newest, weeks), wk
    WHERE wk.week_ord BETWEEN w.aw - 26 AND w.aw - det.newest
    GROUP BY det.detector, det.weeks, w.aw, mfr_name, part_number
),
buckets AS (
    SELECT ad, mfr_name, part_number, (date_ord - ad + 28) // 7 AS bucket, SUM(s)::BIGINT AS s
    FROM a JOIN d ON d.date_ord BETWEEN ad - 28 AND ad + 27
    GROUP BY ALL
),
measures AS (
    SELECT ad, mfr_name, part_number,
           ROUND(AVG(s) FILTER (bucket < 4), 4)::DECIMAL(18,4) AS recent_mean,
           (SUM(s) FILTER (bucket = 3))::DECIMAL(18,4) AS last_week,
           COALESCE(ROUND(AVG(s) FILTER (bucket >= 4), 4), 0)::DECIMAL(18,4) AS later
    FROM buckets GROUP BY ALL
),
judged AS (
    SELECT b.detector, sigmas, confidence_met,
           CASE b.detector WHEN 'trending' THEN last_week > m + sigmas * sd ELSE recent_mean < m - sigmas * sd END AS flag,
           CASE b.detector WHEN 'trending' THEN later > m + sigmas * sd ELSE later < m - sigmas * sd END AS holds
    FROM a JOIN measures USING (ad) JOIN base b USING (aw, mfr_name, part_number),
         (VALUES (0.5::DECIMAL(2,1)), (1.0), (1.5), (2.0), (3.0)) s(sigmas)
    WHERE m IS NOT NULL AND CASE b.detector WHEN 'trending' THEN last_week ELSE recent_mean END IS NOT NULL
)
SELECT detector, sigmas::DECIMAL(2,1) AS sigmas, confidence_met, COUNT(*) AS candidates,
       COUNT(*) FILTER (flag) AS flagged, COUNT(*) FILTER (holds) AS held, COUNT(*) FILTER (flag AND holds) AS flagged_held,
       COUNT(*) FILTER (flag AND holds) / NULLIF(COUNT(*) FILTER (flag), 0)::DOUBLE AS precision,
       COUNT(*) FILTER (flag AND holds) / NULLIF(COUNT(*) FILTER (holds), 0)::DOUBLE AS recall
FROM judged GROUP BY ALL
