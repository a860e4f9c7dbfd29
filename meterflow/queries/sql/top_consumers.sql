WITH weeks AS (
    SELECT meter_id, coalesce(sector, 'unknown') AS sector,
           date_trunc('week', day)::DATE AS week_start, round(sum(kwh), 2) AS kwh
    FROM {{daily_consumption}} used LEFT JOIN meters USING (meter_id)
    WHERE used.kwh IS NOT NULL GROUP BY ALL)
SELECT this.sector, this.week_start,
       (row_number() OVER (PARTITION BY this.sector, this.week_start
                           ORDER BY this.kwh DESC, this.meter_id))::INT AS rank,
       this.meter_id, this.kwh, prev.kwh AS previous_kwh
FROM weeks this
LEFT JOIN weeks prev ON prev.meter_id = this.meter_id AND prev.week_start = this.week_start - 7
QUALIFY rank <= 10
