WITH demand AS {{bucket_demand}},
usual AS (
    SELECT meter_id, day_type, hour_of_day, median(power_total) AS median_kw, mad(power_total) AS mad_kw
    FROM demand GROUP BY ALL HAVING count(*) >= 8)
SELECT meter_id, bucket, power_total, median_kw, mad_kw
FROM demand JOIN usual USING (meter_id, day_type, hour_of_day)
WHERE mad_kw > 0.001 AND abs(power_total - median_kw) > 6 * mad_kw + 0.001
