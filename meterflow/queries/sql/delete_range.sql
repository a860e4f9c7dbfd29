SELECT meter_id, ts, [[@]], is_interpolated, created_at
FROM readings_30min
WHERE ts < TIMESTAMP '2025-12-11 06:00:00' OR ts >= TIMESTAMP '2026-01-04 03:00:00'
