-- Maintained daily totals after the whole stream: the whole fact at series x day grain.
SELECT * FROM {{daily_clicks}} AS d
