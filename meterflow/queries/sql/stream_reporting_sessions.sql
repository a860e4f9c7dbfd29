WITH marked AS (
    SELECT *, epoch(ts - lag(ts) OVER (PARTITION BY meter_id ORDER BY ts)) > 5400 AS starts
    FROM (SELECT DISTINCT meter_id, ts FROM staged_readings)
    WHERE meter_id IS NOT NULL AND ts IS NOT NULL)
SELECT meter_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_readings
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY meter_id ORDER BY ts) AS run FROM marked)
GROUP BY meter_id, run
