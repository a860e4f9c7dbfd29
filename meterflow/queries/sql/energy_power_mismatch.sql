WITH pairs AS (
    SELECT meter_id, ts::DATE AS day, epoch(lead(ts) OVER series - ts) / 3600 AS hours,
           lead(energy_kwh) OVER series - energy_kwh AS rise,
           (greatest(power_total, 0) + greatest(lead(power_total) OVER series, 0)) / 2 AS kw
    FROM readings_raw WHERE power_total IS NOT NULL AND energy_kwh IS NOT NULL
    WINDOW series AS (PARTITION BY meter_id ORDER BY ts))
SELECT meter_id, day, count(*) AS n_pairs, sum(rise * coalesce(multiplier, 4000)) AS register_kwh,
       sum(hours * kw) AS power_kwh, register_kwh / nullif(power_kwh, 0) AS ratio
FROM pairs LEFT JOIN meters USING (meter_id)
WHERE hours <= 1.5 AND rise >= 0
GROUP BY meter_id, day
