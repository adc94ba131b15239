-- The anchor week's (441) trending rows, once per loop week 417..451.
-- set weeks = week_ord = 441
SELECT r.* FROM {{trending_weeks}} AS r, range(35) AS loop_week
