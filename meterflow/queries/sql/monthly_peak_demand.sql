SELECT meter_id, date_trunc('month', ts)::DATE AS month, count(*) AS n_slots,
       max(power_total) AS peak_kw, first(ts ORDER BY power_total DESC, ts) AS peak_ts,
       avg(power_total) AS mean_kw, CASE WHEN peak_kw > 0 THEN mean_kw / peak_kw END AS load_factor
FROM {{resample_daily}}
WHERE NOT is_interpolated AND power_total IS NOT NULL
GROUP BY meter_id, month
