SELECT meter_id, ts, [[@]]
FROM readings_raw
WHERE ts < TIMESTAMP '2026-01-01'
QUALIFY ts = max(ts) OVER (PARTITION BY meter_id)
