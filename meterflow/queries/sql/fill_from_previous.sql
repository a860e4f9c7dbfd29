SELECT meter_id, ts, prev_ts, [[@]] FROM {{daily_slots}}
