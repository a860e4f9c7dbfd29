SELECT meter_id, ts, time_bucket(INTERVAL 30 MINUTE, ts) AS bucket FROM readings_raw
