SELECT id, meter_id, ts, [[@]], created_at
FROM readings_raw
WHERE ts >= TIMESTAMP '2025-12-11 06:00:00' AND ts < TIMESTAMP '2026-01-04 03:00:00'
