WITH history AS (SELECT * FROM readings_raw WHERE false), due AS {{due_items}}
SELECT * FROM {{slots_of_load}}
