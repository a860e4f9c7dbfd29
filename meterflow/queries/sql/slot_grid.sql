SELECT meter_id, unnest(generate_series(TIMESTAMP '2025-12-03', horizon, INTERVAL 30 MINUTE)) AS ts
FROM {{range_horizon}}
