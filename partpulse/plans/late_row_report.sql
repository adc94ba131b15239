-- Load delay of click records per calendar week of the clicks.
WITH r AS (
    SELECT c.week_ord, f.clicks, f.loaded_at, (CAST(timezone('UTC', f.loaded_at) AS DATE) - c.calendar_date) AS lag_days
    FROM part_clicks f JOIN day_calendar c ON f.date_key = c.date_key
)
SELECT week_ord, COUNT(*)::BIGINT AS rows, COUNT(*) FILTER (WHERE lag_days > 2)::BIGINT AS late_rows,
       COALESCE(SUM(clicks) FILTER (WHERE lag_days > 2), 0)::BIGINT AS late_clicks,
       MAX(lag_days)::INTEGER AS max_lag_days, MAX(loaded_at) AS last_loaded_at
FROM r GROUP BY week_ord
