-- The versions that runs without one are given.
-- uses: standing_entries
WITH known AS (
    SELECT model_name, version, run_id FROM model_versions
    UNION ALL
    SELECT model_name, version, run_id FROM registry_changes WHERE action = 'register'
),
asking AS (
    SELECT run_id, entry_value AS model_name, logged_at AS created_at
    FROM standing_entries
    ANTI JOIN known USING (run_id)
    WHERE kind = 'tag' AND entry_name = 'registered_model_name'
),
accuracies AS (
    SELECT run_id, TRY_CAST(entry_value AS DECIMAL(38, 4)) AS accuracy
    FROM standing_entries
    WHERE kind = 'metric' AND entry_name = 'accuracy'
)
SELECT
    run_id,
    model_name,
    coalesce(highest, 0)
    + row_number() OVER (PARTITION BY model_name ORDER BY created_at, run_id) AS version,
    created_at,
    'Text classification model with accuracy ' || accuracy AS description
FROM asking
LEFT JOIN (SELECT model_name, max(version) AS highest FROM known GROUP BY ALL) USING (model_name)
LEFT JOIN accuracies USING (run_id)
