-- Each item with both of its times parsed, and the one that counts.
SELECT *, CASE WHEN ngaygio <> '' THEN coalesce(event_ts, display_ts) END AS ts
FROM (SELECT *,
             CASE WHEN regexp_full_match(ngaygio, '\d{4}-\d{1,2}-\d{1,2}[Tt]\d{1,2}:\d{1,2}:\d{1,2}')
                  THEN try_strptime(upper(ngaygio), '%Y-%m-%dT%H:%M:%S') END AS event_ts,
             CASE WHEN regexp_full_match(gio, '\s*\d{1,2}\s+[A-Z][a-z]{2}\s+\d{4}\s+\d{1,2}:\d{1,2}\s*')
                  THEN try_strptime(trim(regexp_replace(gio, '\s+', ' ', 'g')), '%d %b %Y %H:%M')
             END AS display_ts
      FROM {{source_items}})
