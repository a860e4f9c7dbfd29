SELECT meter_id, ts, [[coalesce(sent.@, kept.@) AS @]],
       CASE WHEN id IS NULL THEN 'inserted'
            WHEN greatest([[sent.@ IS NOT NULL AND sent.@ IS DISTINCT FROM kept.@]]) THEN 'updated'
            ELSE 'unchanged' END AS action
FROM readings_raw kept
FULL JOIN (SELECT * FROM {{storable_staged}}
           QUALIFY arrival_id = max(arrival_id) OVER (PARTITION BY meter_id, ts)) sent
    USING (meter_id, ts)
