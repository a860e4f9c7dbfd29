SELECT meter_id, fetch_date, count(DISTINCT payload_id) AS n_attempts, max(fetched_at) AS last_attempt
FROM payloads
JOIN meters USING (customer_code, meter_id)
JOIN {{resume_point}} USING (meter_id)
LEFT JOIN {{quarantine_responses}} USING (payload_id, meter_id, fetch_date)
WHERE fetch_date < resume_date AND NOT EXISTS (
    SELECT 1 FROM readings_raw kept
    WHERE kept.meter_id = payloads.meter_id AND kept.ts::DATE = payloads.fetch_date
      AND kept.ts > payloads.fetch_date::TIMESTAMP)
GROUP BY meter_id, fetch_date
HAVING bool_and(coalesce(reason, 'empty') <> 'empty')
