SELECT meter_id, ts, reading_ts, prev_ts, n_carried,
       (21 - list_count(list_value([[@]])))::INT AS n_null,
       CASE WHEN reading_ts IS NOT NULL THEN if(n_carried = 0, 'read', 'patched')
            ELSE if(prev_ts IS NULL, 'no_history', 'filled') END AS origin
FROM {{daily_slots}}
