SELECT * EXCLUDE (created_at) FROM {{delete_range}}
UNION ALL
SELECT * FROM {{resample_daily}}
WHERE ts >= TIMESTAMP '2025-12-11 06:00:00' AND ts < TIMESTAMP '2026-01-04 03:00:00'
