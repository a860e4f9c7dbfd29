-- `slots` filled from `readings`, with what each was filled from.
SELECT slots.meter_id, slots.ts, [[round(coalesce(own.@, prev.@), 2) AS @]],
       own.ts IS NULL AS is_interpolated, own.ts AS reading_ts, prev.ts AS prev_ts,
       list_count(list_value([[CASE WHEN own.@ IS NULL THEN prev.@ END]]))::INT AS n_carried
FROM slots
LEFT JOIN (SELECT *, time_bucket(INTERVAL 30 MINUTE, ts) AS bucket FROM readings
           QUALIFY row_number() OVER (PARTITION BY meter_id, bucket ORDER BY ts) = 1) own
       ON own.meter_id = slots.meter_id AND own.bucket = slots.ts
ASOF LEFT JOIN readings prev ON prev.meter_id = slots.meter_id AND slots.ts > prev.ts
