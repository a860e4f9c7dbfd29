SELECT customer_code, meter_id,
       unnest(generate_series(resume_date, DATE '2026-01-05', INTERVAL 1 DAY))::DATE AS fetch_date
FROM meters JOIN {{resume_point}} USING (meter_id)
