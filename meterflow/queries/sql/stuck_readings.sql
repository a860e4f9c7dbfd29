SELECT meter_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_readings, power_total
FROM (SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY ts)
                - row_number() OVER (PARTITION BY meter_id, [[@]] ORDER BY ts) AS run
      FROM readings_raw)
GROUP BY meter_id, run, [[@]]
HAVING n_readings >= 3 AND epoch(end_ts - start_ts) >= 7200 AND power_total <> 0
