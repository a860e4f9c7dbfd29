WITH labelled AS (
    SELECT item.*,
           ts IS NOT NULL AND is_finite AND id IS NULL AND row_number() OVER (
               PARTITION BY meter_id, ts, is_finite ORDER BY fetch_date, payload_id, pos) = 1 AS inserted
    FROM {{rounded_items}} item LEFT JOIN readings_raw USING (meter_id, ts))
SELECT meter_id, fetch_date, count(DISTINCT payload_id) AS n_responses, count(pos) AS n_items,
       count(ts) AS n_clean, count(*) FILTER (inserted) AS n_inserted
FROM (SELECT DISTINCT payload_id, meter_id, fetch_date FROM payloads)
LEFT JOIN labelled USING (payload_id, meter_id, fetch_date)
GROUP BY ALL
