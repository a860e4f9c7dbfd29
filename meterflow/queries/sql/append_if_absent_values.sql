-- The result of append_if_absent without the ids, whose new values are open.
SELECT meter_id, ts, [[@]], false AS is_new FROM readings_raw
UNION ALL
SELECT meter_id, ts, [[@]], true FROM {{new_staged}}
