SELECT CASE WHEN customer_code IS NULL THEN if(month IS NULL, 'fleet', 'month')
            ELSE if(month IS NULL, 'customer', 'customer_month') END AS level,
       customer_code, month, sum(kwh) AS kwh, count(DISTINCT meter_id) AS n_meters,
       count(*) AS n_meter_days
FROM (SELECT *, date_trunc('month', day)::DATE AS month FROM {{daily_consumption}})
JOIN meters USING (meter_id)
WHERE kwh IS NOT NULL
GROUP BY CUBE (customer_code, month)
HAVING count(*) > 0
