SELECT payload_id, pos, voltage_ll_avg, voltage_ln_avg, current_avg, power_factor
FROM {{measured_items}}
