SELECT meter_id, date_trunc('month', bucket)::DATE AS month, count(*) AS n_buckets,
       count(*) FILTER (power_factor < 0.9) AS n_low, min(power_factor) AS min_pf,
       weighted_avg(power_factor, power_total) AS weighted_pf
FROM {{first_per_bucket}}
WHERE power_total > 0 AND power_factor IS NOT NULL
GROUP BY ALL
