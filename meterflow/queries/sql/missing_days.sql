WITH missed AS (
    SELECT meter_id, unnest(generate_series(
        greatest(min(ts)::DATE, DATE '2025-12-01'), DATE '2026-01-04', INTERVAL 1 DAY))::DATE AS day
    FROM meters LEFT JOIN readings_raw USING (meter_id) GROUP BY meter_id
    EXCEPT
    SELECT meter_id, ts::DATE FROM readings_raw WHERE ts > ts::DATE)
SELECT meter_id, day, count(*) OVER (PARTITION BY meter_id, run) AS run_days,
       EXISTS (SELECT 1 FROM repair_requests asked
               WHERE asked.meter_id = numbered.meter_id AND fetch_date = day) AS requested
FROM (SELECT *, day - (row_number() OVER (PARTITION BY meter_id ORDER BY day))::INT AS run
      FROM missed) numbered
