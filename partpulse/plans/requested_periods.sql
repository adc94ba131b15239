-- Distinct as-of periods asked for by valid refresh requests.
WITH v AS (SELECT * FROM {{refresh_request_validation}} AS x WHERE status = 'ok'),
d AS (SELECT v.request_id, v.grain_norm, c.date_ord, c.week_ord FROM v JOIN day_calendar c ON c.calendar_date BETWEEN v.first_date AND v.last_norm),
p AS (
    SELECT grain_norm AS grain, (CASE WHEN grain_norm = 'day' THEN date_ord ELSE week_ord END)::INTEGER AS period_ord,
           COUNT(DISTINCT request_id)::BIGINT AS requests
    FROM d GROUP BY ALL
)
SELECT p.grain, p.period_ord,
       CASE WHEN p.grain = 'day' THEN (SELECT calendar_date FROM day_calendar WHERE date_ord = p.period_ord)
            ELSE (SELECT MIN(calendar_date) FROM day_calendar WHERE week_ord = p.period_ord) END AS label_date,
       p.requests
FROM p
