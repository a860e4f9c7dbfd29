SELECT *
FROM (SELECT payload_id, pos, unnest(list_value([['@']])) AS measure, meter_id, ts,
             unnest(list_value([[kept.@]])) AS stored_value,
             unnest(list_value([[sent.@]])) AS sent_value
      FROM {{clean_readings}} sent JOIN readings_raw kept USING (meter_id, ts))
WHERE stored_value IS DISTINCT FROM sent_value
