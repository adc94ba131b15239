-- Daily underperforming parts as of 1998-06-17.
-- set periods = calendar_date = DATE '1998-06-17'
SELECT * FROM {{underperforming_days}} AS r
