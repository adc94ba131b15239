-- Rows failing each data-quality check of the click fact.
WITH f AS (
    SELECT p.*, p.date_key IN (SELECT date_key FROM day_calendar) AS known,
           regexp_matches(p.part_number, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$') AS blank,
           regexp_matches(p.part_number, '(^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}])|([\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$)') AS padded
    FROM part_clicks p
), c AS (
    SELECT COUNT(*) AS total,
           COUNT(*) FILTER (WHERE date_key IS NULL) AS date_key_null,
           COUNT(*) FILTER (WHERE date_key IS NOT NULL AND NOT known) AS date_key_unknown,
           COUNT(*) FILTER (WHERE part_number IS NULL) AS part_number_null,
           COUNT(*) FILTER (WHERE part_number = '') AS part_number_empty,
           COUNT(*) FILTER (WHERE part_number <> '' AND blank) AS part_number_blank,
           COUNT(*) FILTER (WHERE padded AND NOT blank) AS part_number_padded,
           COUNT(*) FILTER (WHERE mfr_name IS NULL) AS mfr_name_null,
           COUNT(*) FILTER (WHERE contains(mfr_name, '../')) AS mfr_name_traversal,
           COUNT(*) FILTER (WHERE clicks IS NULL) AS clicks_null,
           COUNT(*) FILTER (WHERE clicks < 0) AS clicks_negative,
           COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM part_clicks)) AS repeated_row
    FROM f
)
SELECT k AS "check", v::BIGINT AS rows, total::BIGINT AS rows_total, v / total AS share
FROM c, LATERAL (VALUES
    ('date_key_null', date_key_null), ('date_key_unknown', date_key_unknown), ('part_number_null', part_number_null),
    ('part_number_empty', part_number_empty), ('part_number_blank', part_number_blank), ('part_number_padded', part_number_padded),
    ('mfr_name_null', mfr_name_null), ('mfr_name_traversal', mfr_name_traversal), ('clicks_null', clicks_null),
    ('clicks_negative', clicks_negative), ('repeated_row', repeated_row)) AS t(k, v)
