SELECT meter_id, ts, coalesce(multiplier, 4000) AS multiplier,
       [[@ * if('@' LIKE 'energy%', coalesce(multiplier, 4000), 1) AS @]]
FROM readings_raw LEFT JOIN meters USING (meter_id)
