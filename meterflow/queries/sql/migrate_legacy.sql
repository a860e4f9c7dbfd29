SELECT meter_id, ts, [[printf('%.2f', if('@' LIKE 'energy%', @ / 4000, @))::DOUBLE AS @]]
FROM {{dedup_first}} ANTI JOIN readings_raw USING (meter_id, ts)
