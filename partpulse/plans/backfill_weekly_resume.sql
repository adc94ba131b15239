-- Weekly trending rows of the whole weekly backfill range, each week once.
-- set weeks = week_ord BETWEEN 417 AND 451
SELECT * FROM {{trending_weeks}} AS r
