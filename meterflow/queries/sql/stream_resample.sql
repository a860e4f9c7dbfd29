WITH readings AS (SELECT meter_id, ts, [[@]] FROM readings_raw UNION ALL {{stream_ingest}}),
slots AS {{daily_grid}}
SELECT meter_id, ts, [[@]], is_interpolated FROM {{filled_slots}}
