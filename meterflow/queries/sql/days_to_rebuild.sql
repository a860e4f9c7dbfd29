WITH fresh AS (SELECT meter_id, ts, true AS is_new FROM {{new_staged}}),
own AS (SELECT meter_id, ts::DATE AS day, count(*) AS n_new FROM fresh GROUP BY ALL),
others AS (SELECT meter_id, ts::DATE AS day FROM readings_raw EXCEPT SELECT meter_id, day FROM own)
SELECT meter_id, day, 'new_reading' AS reason, n_new FROM own
UNION ALL
SELECT others.meter_id, day, 'new_predecessor', 0
FROM others
ASOF JOIN (SELECT * FROM fresh UNION ALL SELECT meter_id, ts, false FROM readings_raw) prev
    ON prev.meter_id = others.meter_id AND day::TIMESTAMP > prev.ts
WHERE is_new
