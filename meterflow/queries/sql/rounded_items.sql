-- Each item as a reading, timed or not. printf rounds on the exact binary value.
SELECT payload_id, pos, customer_code, meter_id, fetch_date, ts,
       [[CASE WHEN isfinite(@) THEN printf('%.2f', @)::DOUBLE ELSE @ END AS @]],
       coalesce(least([[isfinite(@)]]), true) AS is_finite
FROM {{measured_items}}
