-- Weekly underperforming parts for week 441.
-- set weeks = week_ord = 441
SELECT * FROM {{underperforming_weeks}} AS r
