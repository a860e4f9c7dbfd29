SELECT payload_id, pos, meter_id, ts FROM {{timed_items}} WHERE ts IS NOT NULL
