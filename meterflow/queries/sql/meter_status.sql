SELECT meter_id, max(ts) FILTER (ts < TIMESTAMP '2026-01-06') AS last_ts,
       count(*) FILTER (ts >= TIMESTAMP '2026-01-06') AS n_future,
       CASE WHEN count(customer_code) = 0 THEN 'unlisted' WHEN n_future > 0 THEN 'future_dated'
            WHEN last_ts IS NULL THEN 'never_read' WHEN last_ts < TIMESTAMP '2026-01-04' THEN 'silent'
            ELSE 'current' END AS status
FROM meters FULL JOIN readings_raw USING (meter_id)
GROUP BY meter_id
