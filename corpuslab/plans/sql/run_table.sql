-- One wide row per run.
-- uses: standing_entries
WITH starts AS (
    SELECT DISTINCT ON (run_id) run_id, experiment, logged_at AS started_at
    FROM run_entries
    ORDER BY logged_at, entry_id
),
params AS (
    PIVOT (FROM standing_entries WHERE kind = 'param')
    ON entry_name IN (
        'model_type', 'use_text_features', 'n_estimators', 'random_state', 'dataset_source',
        'dataset_shape', 'dataset_columns'
    )
    USING max(entry_value)
    GROUP BY run_id
),
metrics AS (
    PIVOT standing_entries
    ON entry_name IN ('accuracy', 'training_samples', 'test_samples', 'n_classes')
    USING max(metric_value)
    GROUP BY run_id
)
FROM starts
LEFT JOIN params USING (run_id)
LEFT JOIN metrics USING (run_id)
