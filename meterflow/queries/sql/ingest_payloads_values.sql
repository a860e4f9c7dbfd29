-- The rows that ingest_payloads appends, without their ids, whose values are open.
SELECT meter_id, ts, [[@]]
FROM {{rounded_items}} ANTI JOIN readings_raw USING (meter_id, ts)
WHERE ts IS NOT NULL AND is_finite
QUALIFY row_number() OVER (PARTITION BY meter_id, ts ORDER BY fetch_date, payload_id, pos) = 1
