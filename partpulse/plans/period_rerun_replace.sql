-- Daily underperforming rows of days 4900..4930 after they are rerun.
-- set periods = date_ord BETWEEN 4900 AND 4930
SELECT * FROM {{underperforming_days}} AS r
