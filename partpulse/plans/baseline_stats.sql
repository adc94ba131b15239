-- Baseline statistics for week 441 over weeks 415..440 (A) and 415..439 (B).
WITH w AS (SELECT * FROM {{weekly_clicks}} AS x WHERE week_ord BETWEEN 415 AND 440)
SELECT mfr_name, part_number,
       COUNT(*)::INTEGER AS weeks_a,
       ROUND(AVG(clicks), 4)::DECIMAL(18,4) AS mean_a,
       ROUND(STDDEV_POP(clicks), 4)::DECIMAL(18,4) AS sd_a,
       (COUNT(*) * 100 // 26)::INTEGER AS confidence_a,
       COUNT(*) FILTER (WHERE week_ord <= 439)::INTEGER AS weeks_b,
       ROUND(AVG(clicks) FILTER (WHERE week_ord <= 439), 4)::DECIMAL(18,4) AS mean_b,
       ROUND(STDDEV_POP(clicks) FILTER (WHERE week_ord <= 439), 4)::DECIMAL(18,4) AS sd_b,
       (COUNT(*) FILTER (WHERE week_ord <= 439) * 100 // 25)::INTEGER AS confidence_b
FROM w GROUP BY ALL
