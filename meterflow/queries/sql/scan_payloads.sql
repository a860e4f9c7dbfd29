SELECT payload_id, pos, customer_code, meter_id, fetch_date,
       item ->> 'mA_DIEMDO' AS item_meter, ngaygio, gio
FROM {{source_items}}
