SELECT meter_id, ts, id, [[@]], count(*) OVER same AS n_copies,
       count(DISTINCT list_value([[@]])) OVER same AS n_versions
FROM legacy_readings
WINDOW same AS (PARTITION BY meter_id, ts)
QUALIFY id = min(id) OVER same
