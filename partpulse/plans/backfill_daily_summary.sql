-- One line per day of the daily backfill with the rows each half produced.
-- set periods = date_ord BETWEEN 4744 AND 4990
WITH u AS (SELECT * FROM {{underperforming_days}} AS x), t AS (SELECT * FROM {{trending_days}} AS y)
SELECT c.date_ord, c.calendar_date,
       (SELECT COUNT(*) FROM u WHERE u.date_ord = c.date_ord)::BIGINT AS underperforming_rows,
       (SELECT COUNT(*) FROM t WHERE t.date_ord = c.date_ord)::BIGINT AS trending_rows,
       ((SELECT COUNT(*) FROM u WHERE u.date_ord = c.date_ord AND u.confidence_met)
        + (SELECT COUNT(*) FROM t WHERE t.date_ord = c.date_ord AND t.confidence_met))::BIGINT AS confident_rows
FROM day_calendar c WHERE c.date_ord BETWEEN 4744 AND 4990
