-- Invocations per scoring function and hour.
-- uses: ingest_log_lines
WITH records AS (
    SELECT
        *,
        split_part(event, ' ', 3) AS phase,
        if(phase = 'started', NULL, execution_time) AS seconds
    FROM ingest_log_lines
    WHERE regexp_full_match(event, 'Lambda invocation (started|completed|failed)')
)
SELECT
    function_name,
    time_bucket(INTERVAL 1 HOUR, logged_at) AS hour_start,
    count(*) FILTER (phase = 'started') AS n_started,
    count(*) FILTER (phase = 'completed') AS n_completed,
    count(*) FILTER (phase = 'failed') AS n_failed,
    avg(seconds) AS mean_seconds,
    max(seconds) AS max_seconds,
    count(*) FILTER (seconds > 30) AS n_over_limit,
    max(memory_used) FILTER (phase = 'completed' AND memory_used <> 0) AS max_memory
FROM records
GROUP BY ALL
