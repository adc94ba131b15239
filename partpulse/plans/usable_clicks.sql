-- Usable fact rows with their calendar attributes (a building block, not a query).
SELECT f.*, c.date_ord, c.week_ord, c.calendar_date
FROM part_clicks f JOIN day_calendar c ON f.date_key = c.date_key
WHERE f.part_number IS NOT NULL AND f.part_number <> ''
