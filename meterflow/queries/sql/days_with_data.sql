SELECT * FROM {{day_range}} SEMI JOIN {{source_items}} USING (customer_code, meter_id, fetch_date)
