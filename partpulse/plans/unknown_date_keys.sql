-- Fact date keys that match no calendar day (NULL keys as one row).
SELECT date_key, COUNT(*)::BIGINT AS rows, SUM(clicks)::BIGINT AS clicks,
       COUNT(DISTINCT (mfr_name, part_number))::BIGINT AS series,
       MIN(loaded_at) AS first_loaded_at, MAX(loaded_at) AS last_loaded_at
FROM part_clicks p
WHERE NOT EXISTS (SELECT 1 FROM day_calendar c WHERE c.date_key = p.date_key)
GROUP BY date_key
