SELECT meter_id, max(ts) AS horizon
FROM readings_raw
WHERE ts >= TIMESTAMP '2025-12-03' AND ts < TIMESTAMP '2026-01-04'
GROUP BY ALL
