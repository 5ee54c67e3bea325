-- The invocation starts with no end within 30 seconds.
-- uses: ingest_log_lines
SELECT line_id, instance_id, function_name, logged_at AS started_at
FROM ingest_log_lines AS started
WHERE event = 'Lambda invocation started' AND NOT EXISTS (
    FROM ingest_log_lines AS ended
    WHERE ended.event IN ('Lambda invocation completed', 'Lambda invocation failed')
        AND ended.instance_id = started.instance_id
        AND ended.function_name IS NOT DISTINCT FROM started.function_name
        AND ended.logged_at BETWEEN started.logged_at AND started.logged_at + INTERVAL 30 SECOND
)
