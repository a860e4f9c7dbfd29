SELECT payload_id, pos, gio, display_ts AS ts FROM {{timed_items}}
