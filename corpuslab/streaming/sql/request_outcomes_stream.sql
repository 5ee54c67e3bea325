-- Requests per function, hour and outcome.
-- uses: checked_requests
SELECT
    function_name,
    time_bucket(INTERVAL 1 HOUR, requested_at) AS hour_start,
    outcome,
    count(*) AS n_requests
FROM checked_requests
GROUP BY ALL
