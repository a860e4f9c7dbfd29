SELECT DISTINCT meter_id, ts::DATE AS day, day::TIMESTAMP AS from_ts, (day + 1)::TIMESTAMP AS to_ts
FROM readings_raw
