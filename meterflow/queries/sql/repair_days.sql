WITH wanted AS (
    SELECT DISTINCT * FROM repair_requests WHERE meter_id IS NOT NULL AND fetch_date IS NOT NULL),
labelled AS (
    SELECT meter_id, fetch_date,
           CASE WHEN ts IS NULL THEN 'untimed'
                WHEN NOT is_finite THEN 'rejected'
                WHEN id IS NULL AND row_number() OVER (
                    PARTITION BY meter_id, ts, is_finite ORDER BY fetch_date, payload_id, pos) = 1
                THEN 'inserted' ELSE 'duplicate' END AS outcome
    FROM {{rounded_items}} JOIN wanted USING (meter_id, fetch_date)
    LEFT JOIN readings_raw USING (meter_id, ts))
SELECT meter_id, fetch_date, count(outcome) AS n_items,
       count(*) FILTER (outcome = 'inserted') AS n_inserted,
       count(*) FILTER (outcome = 'duplicate') AS n_duplicate,
       count(*) FILTER (outcome = 'rejected') AS n_rejected
FROM wanted LEFT JOIN labelled USING (meter_id, fetch_date)
GROUP BY ALL
