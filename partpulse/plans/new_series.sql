-- Series active in days 4908..4914 with no row in weeks 415..439.
WITH u AS (SELECT * FROM {{usable_clicks}} AS x WHERE mfr_name IS NOT NULL)
SELECT mfr_name, part_number,
       SUM(clicks) FILTER (WHERE date_ord BETWEEN 4908 AND 4914)::BIGINT AS clicks_7_days,
       MIN(calendar_date) AS first_date,
       COUNT(*) FILTER (WHERE week_ord < 415)::BIGINT AS prior_rows
FROM u GROUP BY ALL
HAVING COUNT(*) FILTER (WHERE date_ord BETWEEN 4908 AND 4914) > 0
   AND COUNT(*) FILTER (WHERE week_ord BETWEEN 415 AND 439) = 0
