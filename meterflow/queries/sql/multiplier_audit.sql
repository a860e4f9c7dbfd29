SELECT meter_id, valid_from, valid_to, serial, device.multiplier AS device_multiplier, n_readings,
       coalesce(meters.multiplier, 4000) AS billed_multiplier
FROM {{meter_device_history}} device LEFT JOIN meters USING (meter_id)
WHERE device_multiplier <> billed_multiplier
