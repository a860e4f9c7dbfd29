SELECT * EXCLUDE (customer_code, meter_id, fetch_date, ts, exportkwh, serialid, tU_EX, tI_EX)
FROM {{numeric_items}}
