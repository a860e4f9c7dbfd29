SELECT meter_id, ts, arrival_id, [[@]], count(*) OVER (PARTITION BY meter_id) AS n_rows
FROM {{storable_staged}}
QUALIFY row_number() OVER (PARTITION BY meter_id ORDER BY ts DESC, arrival_id) = 1
