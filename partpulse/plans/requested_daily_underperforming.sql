-- Daily underperforming parts for every day valid refresh requests ask for.
-- set periods = date_ord IN (SELECT period_ord FROM {{requested_periods}} AS q WHERE grain = 'day')
SELECT * FROM {{underperforming_days}} AS r
