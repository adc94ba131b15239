-- Records delivered more than once.
SELECT date_key, mfr_name, part_number, clicks, COUNT(*)::BIGINT AS copies, COUNT(DISTINCT loaded_at)::BIGINT AS loads,
       (COUNT(*) - COUNT(DISTINCT loaded_at))::BIGINT AS same_load_extra, MIN(loaded_at) AS first_loaded_at, MAX(loaded_at) AS last_loaded_at
FROM part_clicks GROUP BY date_key, mfr_name, part_number, clicks HAVING COUNT(*) >= 2
