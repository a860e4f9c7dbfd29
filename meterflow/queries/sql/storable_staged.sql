-- The staged readings that the raw table can hold.
SELECT * FROM staged_readings
WHERE meter_id IS NOT NULL AND ts IS NOT NULL AND coalesce(least([[isfinite(@)]]), true)
