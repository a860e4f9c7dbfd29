WITH readings AS (SELECT * FROM readings_raw), slots AS {{slot_grid}}
SELECT meter_id, ts, [[@]], is_interpolated FROM {{filled_slots}}
UNION ALL
SELECT meter_id, ts, [[@]], is_interpolated FROM readings_30min
WHERE ts < TIMESTAMP '2025-12-03' OR ts >= TIMESTAMP '2026-01-04'
