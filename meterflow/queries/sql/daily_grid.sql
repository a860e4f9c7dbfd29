-- The slots of each day of `readings`, up to the day's last reading.
SELECT meter_id, unnest(generate_series(day::TIMESTAMP, horizon, INTERVAL 30 MINUTE)) AS ts
FROM (SELECT meter_id, ts::DATE AS day, max(ts) AS horizon FROM readings GROUP BY ALL)
