WITH slot_days AS (
    SELECT meter_id, ts::DATE AS day, count(*) AS n, count(*) FILTER (is_interpolated) AS flagged,
           max(ts) AS last_slot
    FROM {{incremental_load}} GROUP BY ALL),
history AS (SELECT * FROM readings_raw),
due AS {{due_items}},
raw_days AS (SELECT meter_id, ts::DATE AS day, count(*) AS n FROM {{readings_after_load}} GROUP BY ALL)
SELECT meter_id, day, coalesce(raw_days.n, 0) AS n_readings, coalesce(slot_days.n, 0) AS n_slots,
       coalesce(flagged, 0) AS n_interpolated, last_slot
FROM raw_days FULL JOIN slot_days USING (meter_id, day)
