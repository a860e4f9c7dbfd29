SELECT meter_id, ts::DATE AS day,
       count(*) FILTER (kept.ts IS NULL) AS n_missing,
       count(*) FILTER (fresh.ts IS NULL) AS n_orphan,
       count(*) FILTER (kept.ts = fresh.ts) AS n_matched,
       count(*) FILTER (kept.ts = fresh.ts AND greatest(
           [[coalesce(abs(kept.@ - fresh.@) > 0.005, kept.@ IS DISTINCT FROM fresh.@)]]
       )) AS n_value_changed,
       count(*) FILTER (kept.ts = fresh.ts
           AND kept.is_interpolated IS DISTINCT FROM fresh.is_interpolated) AS n_flag_changed
FROM readings_30min kept FULL JOIN {{resample_daily}} fresh USING (meter_id, ts)
GROUP BY ALL
