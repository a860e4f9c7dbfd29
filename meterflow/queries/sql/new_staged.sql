-- The staged readings that an append inserts.
SELECT * FROM {{storable_staged}} ANTI JOIN readings_raw USING (meter_id, ts)
QUALIFY row_number() OVER (PARTITION BY meter_id, ts ORDER BY arrival_id) = 1
