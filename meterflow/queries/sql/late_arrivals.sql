SELECT meter_id, ts::DATE AS day, count(*) AS n_readings,
       count(*) FILTER (created_at IS NULL) AS n_undated,
       count(*) FILTER (created_at::DATE > ts::DATE + 1) AS n_late,
       count(*) FILTER (newer_loaded < created_at) AS n_out_of_order,
       max(epoch(created_at - ts)) AS max_delay_seconds
FROM (SELECT *, min(created_at) OVER (PARTITION BY meter_id ORDER BY ts DESC) AS newer_loaded
      FROM readings_raw)
GROUP BY ALL
