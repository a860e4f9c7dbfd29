WITH steps AS (
    SELECT meter_id, prev_ts::DATE AS day, register,
           greatest(new_value - prev_value, 0) * coalesce(multiplier, 4000) AS step
    FROM {{register_steps}} LEFT JOIN meters USING (meter_id))
SELECT meter_id, day, sum(step) FILTER (register = 'energy_kwh') AS kwh,
       sum(step) FILTER (register = 'energy_bt') AS kwh_bt,
       sum(step) FILTER (register = 'energy_cd') AS kwh_cd,
       sum(step) FILTER (register = 'energy_td') AS kwh_td
FROM (SELECT DISTINCT meter_id, ts::DATE AS day FROM readings_raw)
LEFT JOIN steps USING (meter_id, day)
GROUP BY ALL
