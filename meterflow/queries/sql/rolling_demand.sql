SELECT meter_id, ts, count(power_total) OVER recent AS n_values,
       avg(power_total) OVER recent AS mean_kw, max(power_total) OVER recent AS max_kw
FROM {{resample_daily}}
WINDOW recent AS (PARTITION BY meter_id ORDER BY ts RANGE INTERVAL 1439 MINUTE PRECEDING)
