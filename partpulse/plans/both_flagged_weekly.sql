-- Parts flagged by both weekly detectors in the same week of the weekly backfill range.
-- set weeks = week_ord BETWEEN 417 AND 451
SELECT u.week_ord, u.mfr_name, u.part_number, u.recent_mean_clicks_per_week, u.recent_drop_in_clicks,
       t.clicks_this_week, t.delta_more_than_one_stddev, (u.confidence_met AND t.confidence_met) AS both_confident
FROM {{underperforming_weeks}} AS u JOIN {{trending_weeks}} AS t
  ON u.week_ord = t.week_ord AND u.mfr_name = t.mfr_name AND u.part_number = t.part_number
