-- One line per week of the weekly backfill with its representative day and row counts.
-- set weeks = week_ord BETWEEN 417 AND 451
WITH u AS (SELECT * FROM {{underperforming_weeks}} AS x), t AS (SELECT * FROM {{trending_weeks}} AS y),
w AS (SELECT week_ord, MIN(calendar_date) AS processing_date FROM day_calendar WHERE week_ord BETWEEN 417 AND 451 GROUP BY week_ord)
SELECT w.week_ord, w.processing_date,
       (SELECT COUNT(*) FROM u WHERE u.week_ord = w.week_ord)::BIGINT AS underperforming_rows,
       (SELECT COUNT(*) FROM t WHERE t.week_ord = w.week_ord)::BIGINT AS trending_rows
FROM w
