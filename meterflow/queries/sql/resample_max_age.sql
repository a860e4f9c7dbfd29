WITH slots AS (
    SELECT meter_id, unnest(range(day::TIMESTAMP, (day + 1)::TIMESTAMP, INTERVAL 15 MINUTE)) AS ts
    FROM (SELECT DISTINCT meter_id, ts::DATE AS day FROM readings_raw)),
sources AS (
    SELECT slots.*,
           CASE WHEN own.ts < slots.ts + INTERVAL 15 MINUTE THEN own END AS read,
           CASE WHEN prev.ts >= slots.ts - INTERVAL 2 HOUR THEN prev END AS carried
    FROM slots
    ASOF LEFT JOIN readings_raw own ON own.meter_id = slots.meter_id AND slots.ts <= own.ts
    ASOF LEFT JOIN readings_raw prev ON prev.meter_id = slots.meter_id AND slots.ts > prev.ts)
SELECT meter_id, ts, coalesce(read.power_total, carried.power_total) AS power_total,
       coalesce(read.energy_kwh, carried.energy_kwh) AS energy_kwh,
       CASE WHEN read.ts IS NOT NULL THEN 'read' WHEN carried.ts IS NOT NULL THEN 'filled'
            ELSE 'missing' END AS origin
FROM sources
