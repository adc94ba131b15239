-- Fact rows no detector can use, with the first reason that applies.
SELECT * FROM (
    SELECT p.*, CASE
        WHEN p.date_key IS NULL THEN 'date_key_null'
        WHEN p.date_key NOT IN (SELECT date_key FROM day_calendar) THEN 'date_key_unknown'
        WHEN p.part_number IS NULL OR p.part_number = '' THEN 'part_number_missing'
        WHEN p.mfr_name IS NULL THEN 'mfr_name_null' END AS reason
    FROM part_clicks p
) WHERE reason IS NOT NULL
