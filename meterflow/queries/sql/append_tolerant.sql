SELECT arrival_id, meter_id, ts,
       CASE WHEN arrival_id IN (SELECT arrival_id FROM {{new_staged}}) THEN 'inserted'
            WHEN arrival_id IN (SELECT arrival_id FROM {{storable_staged}}) THEN 'duplicate'
            ELSE 'rejected' END AS outcome,
       CASE WHEN meter_id IS NULL OR ts IS NULL THEN 'null_key'
            WHEN NOT least([[isfinite(@)]]) THEN 'not_finite' END AS reason
FROM staged_readings
