SELECT arrival_id, meter_id, ts, [[@]] FROM staged_readings ANTI JOIN readings_raw USING (meter_id, ts)
