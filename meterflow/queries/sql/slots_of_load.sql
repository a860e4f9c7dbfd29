-- The rebuilt slots of the days in `due`. Each day gets its own copy of what was stored by then.
WITH readings AS (
    SELECT {'code': meter_id, 'day': day} AS meter_id, ts, [[@]]
    FROM (SELECT DISTINCT meter_id, fetch_date AS day FROM due)
    JOIN {{readings_after_load}} USING (meter_id)
    WHERE fetch_date <= day),
slots AS (SELECT * FROM {{daily_grid}} WHERE ts::DATE = meter_id.day)
SELECT meter_id.code AS meter_id, ts, [[@]], is_interpolated FROM {{filled_slots}}
