-- The as-of days of the daily backfill range.
SELECT date_ord, calendar_date, year, week_ord FROM day_calendar WHERE date_ord BETWEEN 4744 AND 4990
