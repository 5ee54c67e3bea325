-- Calls, outcomes and execution times per function.
-- uses: ingest_log_lines
WITH records AS (
    SELECT called_function, event, if(event = 'Function called', NULL, execution_time) AS seconds
    FROM ingest_log_lines
    WHERE event IN (
        'Function called', 'Function executed successfully', 'Function execution failed'
    )
)
SELECT
    called_function,
    count(*) FILTER (event = 'Function called') AS n_calls,
    count(*) FILTER (event = 'Function executed successfully') AS n_successes,
    count(*) FILTER (event = 'Function execution failed') AS n_errors,
    avg(seconds) AS mean_seconds,
    quantile_cont(seconds, 0.5) AS median_seconds,
    quantile_cont(seconds, 0.95) AS p95_seconds,
    max(seconds) AS max_seconds
FROM records
GROUP BY called_function
