WITH gaps AS (SELECT * FROM {{reading_gaps}} JOIN meters USING (meter_id) WHERE area_code IS NOT NULL),
levels AS (
    SELECT area_code, ts, count(*) FILTER (ts >= gap_start AND ts < gap_end) AS silent
    FROM (SELECT DISTINCT area_code, unnest([gap_start, gap_end]) AS ts FROM gaps)
    JOIN gaps USING (area_code) GROUP BY ALL)
SELECT area_code, min(ts) AS start_ts, max(until) AS end_ts, max(silent) AS peak_meters
FROM (SELECT *, lead(ts) OVER series AS until, count(*) FILTER (silent < 3) OVER series AS run
      FROM levels WINDOW series AS (PARTITION BY area_code ORDER BY ts))
WHERE silent >= 3
GROUP BY area_code, run
