WITH RECURSIVE series AS (
    SELECT meter_id, area_code, bucket, voltage_ll_avg AS volts
    FROM {{first_per_bucket}} JOIN meters USING (meter_id) WHERE voltage_ll_avg > 0),
links AS (
    SELECT a.meter_id AS reached, b.meter_id AS neighbour
    FROM series a JOIN series b USING (area_code, bucket)
    GROUP BY ALL
    HAVING count(*) >= 48 AND min(a.volts) < max(a.volts) AND min(b.volts) < max(b.volts)
       AND corr(a.volts, b.volts) >= 0.9),
reach AS (
    SELECT meter_id, area_code, meter_id AS reached FROM meters
    UNION
    SELECT meter_id, area_code, neighbour FROM reach JOIN links USING (reached))
SELECT meter_id, area_code, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL
