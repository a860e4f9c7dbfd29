SELECT * FROM {{resample_daily}} WHERE ts::DATE = DATE '2026-01-04'
UNION ALL
SELECT meter_id, ts, [[@]], is_interpolated FROM readings_30min WHERE ts::DATE <> DATE '2026-01-04'
