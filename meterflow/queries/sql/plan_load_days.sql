SELECT meter_id, fetch_date AS day, count(pos) AS n_items, count(pos) > 0 AS will_load
FROM {{day_range}} LEFT JOIN {{source_items}} USING (customer_code, meter_id, fetch_date)
GROUP BY ALL
