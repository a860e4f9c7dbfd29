SELECT date_trunc('hour', fetched_at) AS hour_start, count(*) AS n_attempts,
       count(*) FILTER (http_status = 200) AS n_ok,
       count(*) FILTER (http_status = 429) AS n_throttled,
       count(*) FILTER (http_status IS NULL) AS n_no_answer,
       n_attempts - n_ok - n_throttled - n_no_answer AS n_error,
       count(*) FILTER (attempt = 5 AND http_status IS DISTINCT FROM 200) AS n_given_up
FROM (SELECT DISTINCT payload_id, fetched_at, attempt, http_status FROM payloads)
GROUP BY hour_start
