SELECT payload_id, customer_code, meter_id, fetched_at, attempt, http_status, len(items) AS n_items
FROM {{response_lists}} SEMI JOIN meters USING (customer_code, meter_id)
WHERE fetch_date = DATE '2026-01-04'
