WITH listed AS (
    SELECT ts AS peak_ts, customer_code, power_total
    FROM {{resample_daily}} JOIN meters USING (meter_id) WHERE power_total IS NOT NULL),
peaks AS (
    SELECT peak_ts::DATE AS day, peak_ts, round(sum(power_total), 2) AS fleet_kw
    FROM listed GROUP BY peak_ts
    QUALIFY row_number() OVER (PARTITION BY day ORDER BY fleet_kw DESC, peak_ts) = 1)
SELECT day, customer_code, peak_ts, fleet_kw, round(sum(power_total), 2) AS customer_kw,
       CASE WHEN fleet_kw > 0 THEN customer_kw / fleet_kw END AS share
FROM peaks JOIN listed USING (peak_ts)
GROUP BY day, customer_code, peak_ts, fleet_kw
