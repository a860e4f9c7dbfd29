SELECT ts::DATE AS day, measure, count(x) AS n_values, count(*) - count(x) AS n_null,
       count(*) FILTER (x = 0) AS n_zero, count(*) FILTER (x < 0) AS n_negative,
       min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value
FROM readings_raw UNPIVOT INCLUDE NULLS (x FOR measure IN ([[@]]))
GROUP BY ALL
