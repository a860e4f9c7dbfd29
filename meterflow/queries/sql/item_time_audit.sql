SELECT payload_id, pos, meter_id, fetch_date,
       CASE WHEN coalesce(ngaygio, '') = '' THEN 'missing'
            WHEN ts IS NULL THEN 'unparsable'
            WHEN event_ts IS NULL THEN 'fallback'
            WHEN date_trunc('minute', event_ts) <> display_ts THEN 'conflict'
            WHEN ts < fetch_date OR ts > fetch_date + 1 THEN 'other_day' END AS finding,
       ts
FROM {{timed_items}}
WHERE finding IS NOT NULL
