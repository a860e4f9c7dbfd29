-- Each item with its time and its measures, not rounded.
SELECT payload_id, pos, customer_code, meter_id, fetch_date, ts,
       v_AD AS voltage_ab, v_BD AS voltage_bc, v_CD AS voltage_ca,
       (v_AD + v_BD + v_CD) / 3 AS voltage_ll_avg,
       v_A AS voltage_an, v_B AS voltage_bn, v_C AS voltage_cn,
       (v_A + v_B + v_C) / 3 AS voltage_ln_avg,
       a_A AS current_a, a_B AS current_b, a_C AS current_c, (a_A + a_B + a_C) / 3 AS current_avg,
       aP_A AS power_a, aP_B AS power_b, aP_C AS power_c, aP_T AS power_total,
       (pF_A + pF_B + pF_C) / 3 AS power_factor,
       importkwh AS energy_kwh, impbt AS energy_bt, impcd AS energy_cd, imptd AS energy_td
FROM {{numeric_items}}
