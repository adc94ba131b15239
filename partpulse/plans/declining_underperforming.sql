-- Daily underperformers as of 1998-06-17 whose earliest recent bucket is above the latest.
SELECT * FROM {{underperforming_daily}} AS u WHERE recent_drop_in_clicks > 0
