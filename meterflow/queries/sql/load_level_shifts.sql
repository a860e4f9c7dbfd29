-- Each step of the recursion replaces a segment that has a good cut by its two sides.
WITH RECURSIVE segments AS (
    SELECT meter_id, list(day ORDER BY day) AS days, list(kw ORDER BY day) AS kws
    FROM (SELECT meter_id, bucket::DATE AS day, avg(power_total) AS kw
          FROM {{bucket_demand}} WHERE day_type = 'weekday' GROUP BY ALL HAVING count(*) >= 12)
    GROUP BY meter_id
    UNION ALL
    SELECT meter_id, unnest(list_value(days[:cut], days[cut + 1:])), unnest(list_value(head, tail))
    FROM (SELECT *, kws[:cut] AS head, kws[cut + 1:] AS tail,
                 list_var_pop(head) * len(head) + list_var_pop(tail) * len(tail) AS spread
          FROM (SELECT *, unnest(generate_series(3, len(kws) - 3)) AS cut FROM segments)
          QUALIFY row_number() OVER (PARTITION BY meter_id, days ORDER BY round(spread, 6), cut) = 1)
    WHERE spread < list_var_pop(kws) * len(kws) / 2
      AND abs(list_avg(head) - list_avg(tail)) > greatest(abs(list_avg(head)), abs(list_avg(tail))) / 5)
SELECT meter_id, days[1] AS first_day, days[-1] AS last_day, len(kws) AS n_days,
       list_avg(kws) AS mean_kw
FROM segments
QUALIFY n_days = min(n_days) OVER (PARTITION BY meter_id, first_day)
