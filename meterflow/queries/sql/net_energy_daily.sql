WITH firsts AS (
    SELECT meter_id, ts, printf('%.2f', importkwh)::DOUBLE AS taken,
           printf('%.2f', exportkwh)::DOUBLE AS given
    FROM {{numeric_items}} WHERE ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY meter_id, ts ORDER BY fetch_date, payload_id, pos) = 1),
steps AS (
    SELECT meter_id, ts::DATE AS day, lead(taken) OVER series - taken AS step_in,
           lead(given) OVER series - given AS step_out
    FROM firsts WHERE isfinite(taken) AND isfinite(given)
    WINDOW series AS (PARTITION BY meter_id ORDER BY ts))
SELECT meter_id, day,
       round(sum(greatest(step_in, 0) * coalesce(multiplier, 4000)), 2) AS import_kwh,
       round(sum(greatest(step_out, 0) * coalesce(multiplier, 4000)), 2) AS export_kwh,
       round(import_kwh - export_kwh, 2) AS net_kwh
FROM steps LEFT JOIN meters USING (meter_id)
WHERE step_in IS NOT NULL
GROUP BY meter_id, day
