SELECT meter_id, time_bucket(INTERVAL 30 MINUTE, ts) AS bucket, ts, [[@]],
       count(*) OVER (PARTITION BY meter_id, bucket) AS n_readings
FROM readings_raw
QUALIFY row_number() OVER (PARTITION BY meter_id, bucket ORDER BY ts) = 1
