SELECT id, meter_id, ts, [[@]], created_at FROM readings_raw
