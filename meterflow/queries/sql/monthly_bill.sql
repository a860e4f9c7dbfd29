WITH used AS (
    SELECT meter_id, day, customer_code, tariff_code,
           coalesce(kwh_bt, 0) AS bt, coalesce(kwh_cd, 0) AS cd, coalesce(kwh_td, 0) AS td
    FROM {{daily_consumption}} JOIN meters USING (meter_id))
SELECT meter_id, date_trunc('month', day)::DATE AS month, customer_code,
       sum(bt) AS kwh_bt, sum(cd) AS kwh_cd, sum(td) AS kwh_td,
       sum(bt * price_bt + cd * price_cd + td * price_td) AS amount,
       count(*) FILTER (valid_from IS NULL) AS n_unpriced_days
FROM used ASOF LEFT JOIN tariffs ON tariffs.tariff_code = used.tariff_code AND day >= valid_from
GROUP BY ALL
