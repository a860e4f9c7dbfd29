SELECT payload_id, pos, meter_id, fetch_date, ngaygio, greatest(n_items - 1000, 0) AS n_cut
FROM {{source_items}}
WHERE pos < 1000
