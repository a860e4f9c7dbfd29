WITH labelled AS (
    SELECT payload_id, pos, ts, is_finite,
           ts IS NOT NULL AND is_finite AND id IS NULL AND row_number() OVER (
               PARTITION BY meter_id, ts, is_finite ORDER BY payload_id, pos) = 1 AS inserted
    FROM {{rounded_items}} LEFT JOIN readings_raw USING (meter_id, ts))
SELECT payload_id, meter_id, fetch_date, count(pos) AS n_items, count(ts) AS n_clean,
       count(ts) FILTER (inserted) AS n_inserted,
       count(ts) FILTER (is_finite AND NOT inserted) AS n_duplicate,
       count(ts) FILTER (NOT is_finite) AS n_rejected
FROM (SELECT DISTINCT payload_id, meter_id, fetch_date FROM payloads)
LEFT JOIN labelled USING (payload_id)
GROUP BY ALL
