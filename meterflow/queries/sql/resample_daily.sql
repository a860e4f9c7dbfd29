SELECT meter_id, ts, [[@]], is_interpolated FROM {{daily_slots}}
