SELECT id, meter_id, ts, [[@]], created_at,
       CASE WHEN lead(ts) OVER (PARTITION BY meter_id ORDER BY ts) < TIMESTAMP '2026-01-01'
            THEN 'archive' ELSE 'raw' END AS location
FROM readings_raw
