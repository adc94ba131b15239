-- Every refresh request with normalized grain and range, status and period count.
WITH r AS (
    SELECT request_id,
           CASE WHEN lower(trim(grain)) IN ('day', 'week') THEN lower(trim(grain)) END AS grain_norm,
           first_date, COALESCE(last_date, first_date) AS last_norm
    FROM refresh_requests
), d AS (
    SELECT r.request_id, COUNT(*) AS days, COUNT(DISTINCT c.week_ord) AS weeks
    FROM r JOIN day_calendar c ON c.calendar_date BETWEEN r.first_date AND r.last_norm GROUP BY r.request_id
), s AS (
    SELECT r.*, d.days, d.weeks, CASE
        WHEN grain_norm IS NULL THEN 'bad_grain'
        WHEN first_date IS NULL THEN 'no_first_date'
        WHEN last_norm < first_date THEN 'reversed'
        WHEN COALESCE(d.days, 0) = 0 THEN 'no_calendar_day'
        ELSE 'ok' END AS status
    FROM r LEFT JOIN d USING (request_id)
)
SELECT request_id, grain_norm, first_date, last_norm, status,
       (CASE WHEN status <> 'ok' THEN 0 WHEN grain_norm = 'day' THEN days ELSE weeks END)::INTEGER AS periods
FROM s
