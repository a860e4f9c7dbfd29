SELECT coalesce(area_code, 'unknown') AS area_code, window_start, count(*) AS n_readings,
       count(DISTINCT meter_id) AS n_meters, count(*) FILTER (voltage_ll_avg = 0) AS n_off,
       max(power_total) AS max_kw
FROM (SELECT *, time_bucket(INTERVAL 30 MINUTE, unnest([ts, ts - INTERVAL 30 MINUTE])) AS window_start
      FROM readings_raw)
LEFT JOIN meters USING (meter_id)
GROUP BY ALL
