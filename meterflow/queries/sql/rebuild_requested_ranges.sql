WITH readings AS (SELECT * FROM readings_raw),
horizons AS (
    SELECT request_id, meter_id, from_ts, max(ts) AS horizon
    FROM rebuild_requests JOIN readings USING (meter_id)
    WHERE ts >= from_ts AND ts < to_ts
    GROUP BY ALL),
slots AS (
    SELECT meter_id, ts
    FROM (SELECT *, unnest(generate_series(from_ts, horizon, INTERVAL 30 MINUTE)) AS ts FROM horizons) made
    WHERE NOT EXISTS (
        SELECT 1 FROM rebuild_requests later
        WHERE later.meter_id = made.meter_id AND later.request_id > made.request_id
          AND made.ts >= later.from_ts AND made.ts < later.to_ts))
SELECT meter_id, ts, [[@]], is_interpolated FROM {{filled_slots}}
UNION ALL
SELECT meter_id, ts, [[@]], is_interpolated
FROM readings_30min kept
WHERE NOT EXISTS (
    SELECT 1 FROM rebuild_requests request
    WHERE request.meter_id = kept.meter_id AND kept.ts >= from_ts AND kept.ts < to_ts)
