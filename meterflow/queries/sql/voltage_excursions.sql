WITH states AS (
    SELECT meter_id, ts, voltage_ll_avg AS volts, volts::DECIMAL(18, 2) AS exact,
           CASE WHEN exact < nominal_voltage * 0.10 THEN 'off'
                WHEN exact < nominal_voltage * 0.95 THEN 'low'
                WHEN exact > nominal_voltage * 1.05 THEN 'high' ELSE 'normal' END AS state
    FROM readings_raw JOIN meters USING (meter_id)
    WHERE voltage_ll_avg IS NOT NULL AND nominal_voltage > 0),
marked AS (
    SELECT *, state <> lag(state) OVER series OR epoch(ts - lag(ts) OVER series) > 5400 AS starts
    FROM states WINDOW series AS (PARTITION BY meter_id ORDER BY ts))
SELECT meter_id, min(ts) AS start_ts, max(ts) AS end_ts, state, count(*) AS n_readings,
       min(volts) AS min_voltage, max(volts) AS max_voltage
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY meter_id ORDER BY ts) AS run FROM marked)
WHERE state <> 'normal'
GROUP BY meter_id, state, run
