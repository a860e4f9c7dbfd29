SELECT payload_id, pos, [[@]] FROM {{measured_items}}
