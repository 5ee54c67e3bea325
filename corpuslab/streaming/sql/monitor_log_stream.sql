-- The three counters as the log implies them.
-- uses: ingest_log_lines
WITH counted(event, metric, status) AS (
    VALUES
    ('Prediction made', 'model_predictions_total', 'success'),
    ('Prediction failed', 'model_predictions_total', 'error'),
    ('Lambda invocation completed', 'lambda_invocations_total', 'success'),
    ('Lambda invocation failed', 'lambda_invocations_total', 'error'),
    ('File uploaded to S3', 's3_operations_total', 'success'),
    ('File downloaded from S3', 's3_operations_total', 'success'),
    ('S3 operation failed', 's3_operations_total', 'error')
)
SELECT
    metric,
    CASE
        WHEN metric = 'model_predictions_total' THEN model_name
        WHEN metric = 'lambda_invocations_total' THEN function_name
        WHEN event = 'File uploaded to S3' THEN 'upload'
        WHEN event = 'File downloaded from S3' THEN 'download'
        ELSE operation
    END AS subject,
    status,
    count(*) AS total,
    max(logged_at) AS last_logged_at
FROM ingest_log_lines
JOIN counted USING (event)
GROUP BY ALL
