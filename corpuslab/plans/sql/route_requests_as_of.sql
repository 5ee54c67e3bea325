-- The version that the registry held for each request when it was made.
-- uses: version_states
WITH asked AS (
    SELECT DISTINCT
        request_id,
        requested_at,
        coalesce(model_name, 'text-classifier') AS model_name,
        coalesce(stage, 'Production') AS stage
    FROM inference_requests
    WHERE coalesce(model_source, 'registry') = 'registry'
)
SELECT
    request_id,
    asked.model_name,
    max(version) AS served_version,
    arg_max_null(run_id, version) AS run_id
FROM asked
LEFT JOIN version_states AS held
    ON held.model_name = asked.model_name
    AND lower(held.stage) = lower(asked.stage) AND strlen(held.stage) = strlen(asked.stage)
    AND life = 'live'
    AND (step = 0 OR updated_at <= requested_at)
    AND (replaced_at IS NULL OR replaced_at > requested_at)
GROUP BY ALL
