-- Each step of the recursion is one run, and carries a meter's stored times as a list.
WITH RECURSIVE sent AS (
    SELECT meter_id,
           list({'landed': landed, 'day': fetch_date, 'ts': CASE WHEN is_finite THEN ts END}) AS items
    FROM {{rounded_items}} JOIN meters USING (customer_code, meter_id)
    JOIN (SELECT DISTINCT payload_id, fetched_at::DATE AS landed FROM payloads) USING (payload_id)
    GROUP BY ALL),
runs AS (
    SELECT DATE '2026-01-02' AS run_date, meter_id, NULL::DATE AS resume_date, 0::BIGINT AS n_days,
           0::BIGINT AS n_inserted, list_distinct(list(ts)) AS times
    FROM meters LEFT JOIN readings_raw USING (meter_id) GROUP BY meter_id
    UNION ALL
    SELECT today, meter_id, since, len(list_distinct(list_transform(due, lambda x: x.day))),
           len(merged) - len(times), merged
    FROM (SELECT run_date + 1 AS today, meter_id, times, since,
                 list_filter(coalesce(items, []), lambda x:
                     x.landed <= run_date + 1 AND x.day BETWEEN since AND run_date + 1) AS due,
                 list_distinct(times || list_transform(due, lambda x: x.ts)) AS merged
          FROM (SELECT *, coalesce(list_max(times)::DATE - 1, DATE '2025-12-01') AS since FROM runs)
          LEFT JOIN sent USING (meter_id)
          WHERE run_date < DATE '2026-01-05'))
SELECT run_date, meter_id, resume_date, n_days, n_inserted, list_max(times) AS latest_ts
FROM runs
WHERE resume_date IS NOT NULL
