-- One row per night of the daily backfill range: the records it takes, and its result rows.
-- set periods = date_ord BETWEEN 4744 AND 4990
WITH nights AS (
    SELECT date_ord, calendar_date, timezone('UTC', calendar_date + INTERVAL 6 HOUR) AS starts,
           LAG(timezone('UTC', calendar_date + INTERVAL 6 HOUR)) OVER (ORDER BY date_ord) AS before
    FROM day_calendar WHERE @periods@
),
taken AS (
    SELECT n.date_ord, p.clicks, c.calendar_date AS click_day,
           c.date_key IS NOT NULL AND p.part_number <> '' AND p.part_number IS NOT NULL AND p.mfr_name IS NOT NULL AS clean
    FROM nights n JOIN part_clicks p ON p.loaded_at < n.starts AND (n.before IS NULL OR p.loaded_at >= n.before)
    LEFT JOIN day_calendar c ON c.date_key = p.date_key
)
SELECT n.date_ord, n.calendar_date, COUNT(t.date_ord) AS rows_taken, COUNT(*) FILTER (NOT t.clean) AS rows_quarantined,
       COUNT(DISTINCT t.click_day) FILTER (t.clean) AS days_changed, MIN(t.click_day) FILTER (t.clean) AS oldest_day,
       COALESCE(SUM(t.clicks) FILTER (t.clean), 0)::BIGINT AS clicks,
       (SELECT COUNT(*) FROM {{underperforming_daily_as_loaded}} u WHERE u.date_ord = n.date_ord) AS underperforming_rows,
       (SELECT COUNT(*) FROM {{trending_daily_as_loaded}} u WHERE u.date_ord = n.date_ord) AS trending_rows
FROM nights n LEFT JOIN taken t ON t.date_ord = n.date_ord
GROUP BY n.date_ord, n.calendar_date
