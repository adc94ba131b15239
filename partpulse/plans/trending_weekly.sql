-- Weekly trending parts for week 441.
-- set weeks = week_ord = 441
SELECT * FROM {{trending_weeks}} AS r
