WITH history AS (SELECT * FROM readings_raw), due AS {{due_items}}
SELECT * FROM {{slots_of_load}}
UNION ALL
SELECT meter_id, ts, [[@]], is_interpolated
FROM readings_30min kept ANTI JOIN due ON due.meter_id = kept.meter_id AND fetch_date = kept.ts::DATE
