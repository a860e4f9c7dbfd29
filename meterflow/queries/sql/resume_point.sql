SELECT meter_id, latest_date, coalesce(latest_date - 1, DATE '2025-12-01') AS resume_date
FROM meters LEFT JOIN {{latest_date}} USING (meter_id)
