SELECT meter_id, ts::DATE AS day, count(*) AS n_readings, 0::BIGINT AS n_slots,
       0::BIGINT AS n_interpolated, NULL::TIMESTAMP AS last_slot
FROM readings_raw
GROUP BY meter_id, day
