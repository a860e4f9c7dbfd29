-- Rounding goes by the shortest decimal text of each value.
SELECT id, meter_id, ts, [[round(@::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS @]], created_at
FROM legacy_readings
