-- Daily trending results of the daily backfill range as first produced.
-- set periods = date_ord BETWEEN 4744 AND 4990
SELECT * FROM {{trending_days_as_loaded}} AS r
