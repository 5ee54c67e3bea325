-- Each training start with its outcome.
-- uses: ingest_log_lines
WITH paired AS (
    SELECT
        *,
        lead(record) OVER (
            PARTITION BY instance_id, model_name, version ORDER BY logged_at, line_id
        ) AS successor
    FROM ingest_log_lines AS record
    WHERE event IN ('Training started', 'Training completed', 'Prediction failed')
)
SELECT
    line_id,
    instance_id,
    model_name,
    model_type,
    dataset_size,
    logged_at AS started_at,
    CASE successor.event
        WHEN 'Training completed' THEN 'completed'
        WHEN 'Prediction failed' THEN 'failed'
        ELSE 'unfinished'
    END AS outcome,
    CASE WHEN outcome <> 'unfinished' THEN successor.logged_at END AS ended_at,
    CASE WHEN outcome = 'completed' THEN successor.training_time END AS training_time,
    CASE WHEN outcome = 'completed' THEN successor.accuracy END AS accuracy
FROM paired
WHERE event = 'Training started'
