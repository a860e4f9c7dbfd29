WITH sightings AS (
    SELECT meter_id, ts, serialid::BIGINT AS serial, tU_EX::BIGINT * tI_EX::BIGINT AS multiplier
    FROM {{numeric_items}}
    WHERE ts IS NOT NULL AND len(list_filter(
        [serialid, tU_EX, tI_EX], lambda x: x BETWEEN 1 AND 2147483647 AND x = floor(x))) = 3
    QUALIFY row_number() OVER (PARTITION BY meter_id, ts ORDER BY payload_id, pos) = 1),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY ts)
              - row_number() OVER (PARTITION BY meter_id, serial, multiplier ORDER BY ts) AS run
    FROM sightings)
SELECT meter_id, min(ts) AS valid_from,
       lead(min(ts)) OVER (PARTITION BY meter_id ORDER BY min(ts)) AS valid_to,
       serial, multiplier, count(*) AS n_readings
FROM numbered
GROUP BY meter_id, serial, multiplier, run
