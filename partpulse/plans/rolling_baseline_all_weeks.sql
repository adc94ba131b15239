-- The 26-week trailing baseline of every series for every calendar week.
WITH weeks AS (SELECT DISTINCT week_ord AS aw FROM day_calendar)
SELECT aw AS week_ord, mfr_name, part_number, COUNT(*)::INTEGER AS weeks,
       ROUND(AVG(clicks), 4)::DECIMAL(18,4) AS mean_clicks_per_week,
       ROUND(STDDEV_POP(clicks), 4)::DECIMAL(18,4) AS stdev_per_week,
       (COUNT(*) * 100 // 26)::INTEGER AS confidence
FROM weeks JOIN {{weekly_clicks}} AS w ON w.week_ord BETWEEN aw - 26 AND aw - 1
GROUP BY ALL
