WITH points AS (SELECT meter_id, ts, energy_kwh AS kwh FROM readings_raw WHERE kwh IS NOT NULL),
grid AS (
    SELECT meter_id, unnest(generate_series(
        time_bucket(INTERVAL 30 MINUTE, min(ts)), max(ts), INTERVAL 30 MINUTE)) AS ts
    FROM points GROUP BY meter_id)
SELECT grid.meter_id, grid.ts,
       CASE WHEN a.ts = b.ts THEN a.kwh
            WHEN b.kwh >= a.kwh
            THEN a.kwh + (b.kwh - a.kwh) * epoch(grid.ts - a.ts) / epoch(b.ts - a.ts) END AS energy_kwh,
       a.ts <> b.ts AS is_estimated
FROM grid
ASOF JOIN points a ON a.meter_id = grid.meter_id AND grid.ts >= a.ts
ASOF JOIN points b ON b.meter_id = grid.meter_id AND grid.ts <= b.ts
WHERE grid.ts < TIMESTAMP '2026-01-06'
