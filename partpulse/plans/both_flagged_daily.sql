-- Parts flagged by both daily detectors on the same day of the daily backfill range.
-- set periods = date_ord BETWEEN 4744 AND 4990
SELECT u.date_ord, u.calendar_date, u.mfr_name, u.part_number, u.recent_mean_clicks_per_week, u.recent_drop_in_clicks,
       t.clicks_this_week, t.delta_more_than_one_stddev, (u.confidence_met AND t.confidence_met) AS both_confident
FROM {{underperforming_days}} AS u JOIN {{trending_days}} AS t
  ON u.date_ord = t.date_ord AND u.mfr_name = t.mfr_name AND u.part_number = t.part_number
