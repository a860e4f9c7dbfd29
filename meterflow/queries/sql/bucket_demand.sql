-- The half hours with a power value, under the day type and hour they are compared by.
SELECT meter_id, bucket, power_total, if(isodow(bucket) > 5, 'weekend', 'weekday') AS day_type,
       hour(bucket)::INT AS hour_of_day
FROM {{first_per_bucket}}
WHERE power_total IS NOT NULL
