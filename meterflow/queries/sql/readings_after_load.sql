-- `history` and the readings that the items `due` add, each with the day that brought it.
SELECT meter_id, ts, [[@]], DATE '0001-01-01' AS fetch_date FROM history
UNION ALL
SELECT meter_id, ts, [[@]], fetch_date
FROM due ANTI JOIN history USING (meter_id, ts)
WHERE ts IS NOT NULL AND is_finite
QUALIFY row_number() OVER (PARTITION BY meter_id, ts ORDER BY fetch_date, payload_id, pos) = 1
