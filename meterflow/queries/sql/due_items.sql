-- The items that a load on 2026-01-05 takes, given the readings `history`.
SELECT item.*
FROM {{rounded_items}} item
JOIN meters USING (customer_code, meter_id)
LEFT JOIN (SELECT meter_id, max(ts)::DATE AS latest FROM history GROUP BY ALL) USING (meter_id)
WHERE fetch_date BETWEEN coalesce(latest - 1, DATE '2025-12-01') AND DATE '2026-01-05'
