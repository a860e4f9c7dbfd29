WITH series AS {{resample_daily}}
SELECT a.meter_id, a.ts,
       CASE WHEN b.energy_kwh >= a.energy_kwh
            THEN (b.energy_kwh - a.energy_kwh) * coalesce(multiplier, 4000) END AS kwh,
       a.is_interpolated OR b.is_interpolated AS is_estimated
FROM series a JOIN series b ON b.meter_id = a.meter_id AND b.ts = a.ts + INTERVAL 30 MINUTE
LEFT JOIN meters ON meters.meter_id = a.meter_id
