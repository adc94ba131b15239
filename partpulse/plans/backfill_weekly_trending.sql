-- Weekly trending parts for every week of the weekly backfill range.
-- set weeks = week_ord BETWEEN 417 AND 451
SELECT * FROM {{trending_weeks}} AS r
