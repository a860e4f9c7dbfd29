WITH items AS {{source_items}},
entries AS (
    SELECT unnest(json_keys(item)) AS field, unnest(json_type(item, '$.*')) AS type
    FROM items WHERE json_type(item) = 'OBJECT')
SELECT field,
       count(*) FILTER (type IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS n_number,
       count(*) FILTER (type = 'VARCHAR') AS n_string,
       count(*) FILTER (coalesce(type, 'NULL') = 'NULL') AS n_null,
       count(*) FILTER (type IN ('BOOLEAN', 'ARRAY', 'OBJECT')) AS n_other,
       (SELECT count(*) FROM items) - count(*) AS n_missing,
       regexp_full_match(field, 'mA_DIEMDO|serialid|ngaygio|gio|(im|ex)p(ortkwh|bt|cd|td)|c[12]'
           || '|a_[ABCT](_EX)?|a_[ABC]_1|v_[ABC]D?|(pF|paD|f)_[ABC]|[ar]P_[ABCT]|t[UI]_EX'
           || '|phasE_ROTATION') AS documented
FROM entries
GROUP BY field
