SELECT meter_id, ts, 'bands' AS rule,
       round(energy_kwh - energy_bt - energy_cd - energy_td, 2) AS difference
FROM readings_raw WHERE abs(difference) > 0.02
UNION ALL
SELECT meter_id, ts, 'phases', round(power_total - power_a - power_b - power_c, 2) AS difference
FROM readings_raw WHERE abs(difference) > 24
