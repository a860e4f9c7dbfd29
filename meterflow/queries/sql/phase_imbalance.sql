WITH imbalances AS (
    SELECT meter_id, ts::DATE AS day, list_transform(
        list_value(list_value(voltage_ab, voltage_bc, voltage_ca),
                   list_value(current_a, current_b, current_c)),
        lambda phases: CASE WHEN list_count(phases) = 3 AND list_avg(phases) > 0 THEN 100 * list_max(
            list_transform(phases, lambda x: abs(x / list_avg(phases) - 1))) END) AS pct
    FROM readings_raw)
SELECT meter_id, day,
       count(pct[1]) AS n_voltage, avg(pct[1]) AS mean_voltage_pct, max(pct[1]) AS max_voltage_pct,
       count(pct[2]) AS n_current, avg(pct[2]) AS mean_current_pct, max(pct[2]) AS max_current_pct
FROM imbalances
GROUP BY ALL
