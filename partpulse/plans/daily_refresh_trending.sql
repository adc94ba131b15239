-- Daily trending table after the daily refresh of 1998-06-17.
-- set periods = calendar_date = DATE '1998-06-17'
SELECT * FROM {{trending_days}} AS r
