SELECT ts, count(*) AS n_meters, count(*) FILTER (is_interpolated) AS n_filled,
       round(sum(power_total), 2) AS total_kw,
       round(coalesce(sum(power_total) FILTER (is_interpolated), 0), 2) AS filled_kw
FROM {{resample_daily}}
WHERE power_total IS NOT NULL
GROUP BY ts
