SELECT meter_id, lag(ts) OVER series AS gap_start, ts AS gap_end,
       epoch(gap_end - gap_start) AS gap_seconds,
       round(energy_kwh - lag(energy_kwh) OVER series, 2) AS register_change
FROM readings_raw
WINDOW series AS (PARTITION BY meter_id ORDER BY ts)
QUALIFY gap_seconds > 5400
