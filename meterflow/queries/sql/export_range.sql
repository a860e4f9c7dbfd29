SELECT id, meter_id, ts, [[@]], created_at
FROM readings_raw
WHERE ts >= TIMESTAMP '2025-12-01' AND ts < TIMESTAMP '2026-01-01'
