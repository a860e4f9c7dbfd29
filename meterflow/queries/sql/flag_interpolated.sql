SELECT meter_id, ts, reading_ts, is_interpolated FROM {{daily_slots}}
