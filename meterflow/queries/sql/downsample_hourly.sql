SELECT meter_id, hour_start, count(*) AS n_readings, first(kw ORDER BY ts) AS first_kw,
       last(kw ORDER BY ts) AS last_kw, min(kw) AS min_kw, max(kw) AS max_kw,
       sum(kw * epoch(until - ts)) / sum(epoch(until - ts)) AS weighted_kw
FROM (SELECT meter_id, ts, power_total AS kw, date_trunc('hour', ts) AS hour_start,
             least(lead(ts) OVER (PARTITION BY meter_id ORDER BY ts),
                   hour_start + INTERVAL 1 HOUR) AS until
      FROM readings_raw WHERE power_total IS NOT NULL)
GROUP BY ALL
