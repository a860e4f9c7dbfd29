WITH series AS {{resample_daily}}
SELECT meter_id, day, list(power_total ORDER BY ts) AS power_kw,
       string_agg(CASE is_interpolated WHEN true THEN 'F' WHEN false THEN 'R' ELSE '-' END, ''
                  ORDER BY ts) AS quality
FROM (SELECT *, unnest(range(day::TIMESTAMP, (day + 1)::TIMESTAMP, INTERVAL 30 MINUTE)) AS ts
      FROM (SELECT DISTINCT meter_id, ts::DATE AS day FROM series))
LEFT JOIN series USING (meter_id, ts)
GROUP BY ALL
