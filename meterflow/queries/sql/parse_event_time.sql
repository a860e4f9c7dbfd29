SELECT payload_id, pos, ngaygio, event_ts AS ts FROM {{timed_items}}
