SELECT payload_id, meter_id, fetch_date,
       CASE WHEN http_status IS NULL THEN 'no_answer'
            WHEN http_status <> 200 THEN 'http_error'
            WHEN body IS NULL OR NOT json_valid(body) THEN 'not_json'
            WHEN json_type(body, '$.soLieu.items') IS DISTINCT FROM 'ARRAY' THEN 'no_list'
            ELSE 'empty' END AS reason,
       max(len(items)) OVER (PARTITION BY meter_id, fetch_date) > 0 AS recovered
FROM {{response_lists}}
QUALIFY len(items) = 0
