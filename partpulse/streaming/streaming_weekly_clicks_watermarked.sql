-- Weekly totals of usable records loaded at most 7 days after the Monday following their week.
WITH d AS (SELECT week_ord, MAX(calendar_date) + 1 AS next_monday FROM day_calendar GROUP BY week_ord)
SELECT u.mfr_name, u.part_number, u.week_ord, SUM(u.clicks)::BIGINT AS clicks, COUNT(*)::BIGINT AS rows
FROM {{usable_clicks}} AS u JOIN d USING (week_ord)
WHERE u.loaded_at <= timezone('UTC', (d.next_monday + 7)::TIMESTAMP)
GROUP BY ALL
