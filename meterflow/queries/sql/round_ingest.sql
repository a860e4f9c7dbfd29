SELECT payload_id, pos, [[@]] FROM {{rounded_items}}
