-- Each item as JSON, with its origin.
SELECT *, item ->> 'ngaygio' AS ngaygio, item ->> 'gio' AS gio
FROM (SELECT payload_id, (generate_subscripts(items, 1) - 1)::INT AS pos, customer_code, meter_id,
             fetch_date, len(items) AS n_items, unnest(items) AS item
      FROM {{response_lists}})
