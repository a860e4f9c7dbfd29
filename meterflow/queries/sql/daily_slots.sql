-- The daily slots of the raw table, with what each was filled from.
WITH readings AS (SELECT * FROM readings_raw), slots AS {{daily_grid}}
SELECT * FROM {{filled_slots}}
