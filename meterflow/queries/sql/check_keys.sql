SELECT table_name, meter_id, ts, count(*) AS n_rows,
       if(meter_id IS NULL OR ts IS NULL, 'null_key', 'duplicate') AS reason
FROM (SELECT 'readings_raw' AS table_name, meter_id, ts FROM readings_raw
      UNION ALL SELECT 'readings_30min', meter_id, ts FROM readings_30min
      UNION ALL SELECT 'staged_readings', meter_id, ts FROM staged_readings
      UNION ALL SELECT 'legacy_readings', meter_id, ts FROM legacy_readings)
GROUP BY table_name, meter_id, ts
HAVING n_rows > 1 OR reason = 'null_key'
