-- Violations of each calendar fitness check.
WITH c AS (
    SELECT *, calendar_date - CAST((dayofweek(calendar_date) + 6) % 7 AS INTEGER) AS monday FROM day_calendar
), v AS (
    SELECT
      (SELECT COUNT(*) FROM c WHERE date_key IN (SELECT date_key FROM c GROUP BY date_key HAVING COUNT(*) > 1)) AS date_key_repeated,
      (SELECT COUNT(*) FROM c WHERE calendar_date IN (SELECT calendar_date FROM c GROUP BY calendar_date HAVING COUNT(*) > 1)) AS date_repeated,
      (SELECT COUNT(*) FROM c WHERE date_key <> CAST(strftime(calendar_date, '%Y%m%d') AS BIGINT)) AS date_key_mismatch,
      (SELECT COUNT(*) FROM (SELECT date_ord, LAG(date_ord) OVER (ORDER BY calendar_date, date_ord) AS p FROM c) WHERE p IS NOT NULL AND date_ord <> p + 1) AS date_ord_gap,
      (SELECT COUNT(*) FROM c WHERE monday IN (SELECT monday FROM c GROUP BY monday HAVING COUNT(DISTINCT week_ord) > 1)
                               OR week_ord IN (SELECT week_ord FROM c GROUP BY week_ord HAVING COUNT(DISTINCT monday) > 1)) AS week_split,
      (SELECT COUNT(*) FROM c WHERE year <> year(calendar_date)) AS year_mismatch,
      (SELECT COUNT(*) FROM c WHERE week_desc <> 'Week of ' || strftime(monday, '%Y-%m-%d')) AS week_desc_mismatch,
      (SELECT COUNT(*) FROM c WHERE date_key IS NULL OR calendar_date IS NULL OR date_ord IS NULL OR week_ord IS NULL OR year IS NULL OR week_desc IS NULL) AS null_value
)
SELECT k AS "check", n::BIGINT AS violations FROM v, LATERAL (VALUES
  ('date_key_repeated', date_key_repeated), ('date_repeated', date_repeated), ('date_key_mismatch', date_key_mismatch),
  ('date_ord_gap', date_ord_gap), ('week_split', week_split), ('year_mismatch', year_mismatch),
  ('week_desc_mismatch', week_desc_mismatch), ('null_value', null_value)) AS t(k, n)
