-- Each register value with the one before it, nulls left out.
SELECT meter_id, register, ts, lag(ts) OVER series AS prev_ts,
       lag(new_value) OVER series AS prev_value, new_value
FROM readings_raw UNPIVOT (new_value FOR register IN (energy_kwh, energy_bt, energy_cd, energy_td))
WINDOW series AS (PARTITION BY meter_id, register ORDER BY ts)
