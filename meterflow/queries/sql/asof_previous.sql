SELECT arrival_id, sent.meter_id, sent.ts, prev.id AS prev_id, prev.ts AS prev_ts,
       prev.power_total AS prev_power_total, prev.energy_kwh AS prev_energy_kwh
FROM staged_readings sent
ASOF LEFT JOIN readings_raw prev ON prev.meter_id = sent.meter_id AND sent.ts > prev.ts
