SELECT payload_id, pos, meter_id, fetch_date, ts, [[@]] FROM {{rounded_items}} WHERE ts IS NOT NULL
