SELECT meter_id, day, count(*) AS n_readings, count(*) FILTER (blank) AS n_blank,
       count(DISTINCT half) AS n_real, max(half) + 1 - n_real AS n_filled, 47 - max(half) AS n_tail,
       greatest(max(skipped), n_tail) AS longest_empty
FROM (SELECT meter_id, ts::DATE AS day, coalesce([[@]]) IS NULL AS blank,
             hour(ts) * 2 + minute(ts) // 30 AS half,
             half - 1 - lag(half, 1, -1) OVER (PARTITION BY meter_id, day ORDER BY ts) AS skipped
      FROM readings_raw)
GROUP BY meter_id, day
