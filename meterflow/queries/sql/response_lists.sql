-- Each distinct response with its list of items, which is empty if it has none.
SELECT *,
       coalesce(CASE WHEN http_status = 200 AND json_valid(body)
                     THEN json_extract(body, '$.soLieu.items[*]') END, []) AS items
FROM (SELECT DISTINCT * FROM payloads)
