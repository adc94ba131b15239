-- Daily underperforming rows of the whole daily backfill range, each day once.
-- set periods = date_ord BETWEEN 4744 AND 4990
SELECT * FROM {{underperforming_days}} AS r
