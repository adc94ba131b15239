-- Daily trending parts for every day of the daily backfill range.
-- set periods = date_ord BETWEEN 4744 AND 4990
SELECT * FROM {{trending_days}} AS r
