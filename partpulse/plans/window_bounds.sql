-- Window bounds of the four detector presets as of 1998-06-17.
WITH a AS (SELECT date_ord, week_ord FROM day_calendar WHERE calendar_date = DATE '1998-06-17')
SELECT 'underperforming_daily' AS detector, week_ord - 26 AS baseline_first_week, week_ord - 1 AS baseline_last_week, 26 AS divisor, date_ord - 28 AS recent_first, date_ord - 1 AS recent_last, 'day' AS recent_unit FROM a
UNION ALL SELECT 'trending_daily', week_ord - 26, week_ord - 2, 25, date_ord - 7, date_ord - 1, 'day' FROM a
UNION ALL SELECT 'underperforming_weekly', week_ord - 26, week_ord - 1, 26, week_ord - 4, week_ord - 1, 'week' FROM a
UNION ALL SELECT 'trending_weekly', week_ord - 26, week_ord - 2, 25, week_ord - 1, week_ord - 1, 'week' FROM a
