SELECT meter_id, ts::DATE AS day, phase, id, ts, voltage
FROM (SELECT *, unnest(['A', 'B', 'C']) AS phase, unnest(volts) AS voltage
      FROM (SELECT *, [voltage_an, voltage_bn, voltage_cn] AS volts FROM readings_raw))
WHERE list_count(volts) = 3 AND list_max(volts) > 0 AND voltage * 2 < list_max(volts)
QUALIFY id = min(id) OVER (PARTITION BY meter_id, day, phase)
