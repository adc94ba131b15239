-- The as-of weeks of the weekly backfill range with their earliest day.
SELECT week_ord, MIN(calendar_date) AS processing_date, arg_min(year, calendar_date) AS year, arg_min(week_desc, calendar_date) AS week_desc
FROM day_calendar WHERE week_ord BETWEEN 417 AND 451 GROUP BY week_ord
