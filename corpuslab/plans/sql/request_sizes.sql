-- Requests and body sizes per function and day.
SELECT
    function_name,
    timezone('UTC', requested_at)::DATE AS request_day,
    count(*) AS n_requests,
    sum(size)::BIGINT AS total_size,
    avg(size) AS mean_size,
    max(size) AS max_size
FROM (SELECT DISTINCT *, coalesce(length(body), 0) AS size FROM inference_requests)
GROUP BY ALL
