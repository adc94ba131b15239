-- Daily trending rows as of 1998-06-17 (row order is checked separately).
SELECT * FROM {{trending_daily}} AS t
