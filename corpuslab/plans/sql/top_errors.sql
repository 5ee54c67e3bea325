-- The ten most frequent error messages of each event.
-- uses: ingest_log_lines
SELECT
    event,
    error,
    (row_number() OVER (PARTITION BY event ORDER BY count(*) DESC, error))::INTEGER AS place,
    count(*) AS n_records,
    count(DISTINCT instance_id) AS n_instances,
    min(logged_at) AS first_seen,
    max(logged_at) AS last_seen
FROM ingest_log_lines
WHERE level = 'error' AND error IS NOT NULL
GROUP BY event, error
QUALIFY place <= 10
