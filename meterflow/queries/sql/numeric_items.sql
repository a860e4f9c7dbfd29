-- Each item with its time and its numeric fields as doubles.
SELECT payload_id, pos, customer_code, meter_id, fetch_date, ts,
       n[1] AS v_AD, n[2] AS v_BD, n[3] AS v_CD, n[4] AS v_A, n[5] AS v_B, n[6] AS v_C,
       n[7] AS a_A, n[8] AS a_B, n[9] AS a_C, n[10] AS aP_A, n[11] AS aP_B, n[12] AS aP_C,
       n[13] AS aP_T, n[14] AS pF_A, n[15] AS pF_B, n[16] AS pF_C,
       n[17] AS importkwh, n[18] AS impbt, n[19] AS impcd, n[20] AS imptd,
       n[21] AS exportkwh, n[22] AS serialid, n[23] AS tU_EX, n[24] AS tI_EX
FROM (SELECT *, list_transform(
          json_extract(item, ['v_AD', 'v_BD', 'v_CD', 'v_A', 'v_B', 'v_C', 'a_A', 'a_B', 'a_C',
                              'aP_A', 'aP_B', 'aP_C', 'aP_T', 'pF_A', 'pF_B', 'pF_C',
                              'importkwh', 'impbt', 'impcd', 'imptd',
                              'exportkwh', 'serialid', 'tU_EX', 'tI_EX']),
          lambda value: CASE
              WHEN json_type(value) = 'BOOLEAN' THEN value::BOOLEAN::DOUBLE
              WHEN regexp_full_match(lower(value ->> '$'),
                                     '\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)\s*')
              THEN regexp_replace(value ->> '$', '\s', '', 'g')::DOUBLE END) AS n
      FROM {{timed_items}})
