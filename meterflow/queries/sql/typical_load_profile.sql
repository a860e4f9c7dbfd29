SELECT meter_id, day_type, hour_of_day, count(*) AS n_values,
       quantile_cont(power_total, 0.1) AS p10_kw, quantile_cont(power_total, 0.5) AS median_kw,
       quantile_cont(power_total, 0.9) AS p90_kw
FROM {{bucket_demand}}
GROUP BY ALL
