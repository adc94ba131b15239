-- Trending rows of every day whose 06:00 UTC lies within the load times of the fact, from records loaded before it.
-- set periods = timezone('UTC', calendar_date + INTERVAL 6 HOUR) BETWEEN (SELECT MIN(loaded_at) FROM part_clicks) AND (SELECT MAX(loaded_at) FROM part_clicks)
SELECT * FROM {{trending_days_as_loaded}} AS r
