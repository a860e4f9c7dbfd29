WITH corrected AS MATERIALIZED {{upsert_corrections}},
new_bills AS (WITH readings_raw AS (SELECT * FROM corrected) SELECT * FROM {{monthly_bill}})
SELECT meter_id, month, customer_code,
       coalesce(was.amount, 0) AS old_amount, coalesce(now.amount, 0) AS new_amount,
       new_amount - old_amount AS adjustment,
       round(coalesce(now.kwh_bt + now.kwh_cd + now.kwh_td, 0)
             - coalesce(was.kwh_bt + was.kwh_cd + was.kwh_td, 0), 2) AS kwh_change
FROM {{monthly_bill}} was FULL JOIN new_bills now USING (meter_id, month, customer_code)
WHERE abs(adjustment) > 0.005
