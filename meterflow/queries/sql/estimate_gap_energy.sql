WITH gap_hours AS (
    SELECT *, if(isodow(hour_start) > 5, 'weekend', 'weekday') AS day_type,
           hour(hour_start) AS hour_of_day,
           epoch(least(gap_end, hour_start + INTERVAL 1 HOUR) - greatest(gap_start, hour_start)) AS span
    FROM (SELECT *, unnest(range(date_trunc('hour', gap_start), gap_end, INTERVAL 1 HOUR)) AS hour_start
          FROM {{reading_gaps}} WHERE register_change >= 0))
SELECT meter_id, gap_start, hour_start,
       if(sum(weight) OVER gap > 0, weight / sum(weight) OVER gap, span / sum(span) OVER gap)
           * register_change * coalesce(multiplier, 4000) AS kwh
FROM (SELECT *, if(median_kw >= 0.001, span * median_kw, 0) AS weight
      FROM gap_hours LEFT JOIN {{typical_load_profile}} USING (meter_id, day_type, hour_of_day))
LEFT JOIN meters USING (meter_id)
WINDOW gap AS (PARTITION BY meter_id, gap_start)
