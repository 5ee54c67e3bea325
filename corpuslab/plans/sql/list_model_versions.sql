-- The versions of the default model.
-- uses: run_table
SELECT
    version,
    row_number() OVER (ORDER BY version DESC) AS place,
    status,
    stage,
    run_id,
    created_at,
    updated_at,
    accuracy
FROM model_versions
LEFT JOIN run_table USING (run_id)
WHERE model_name = 'text-classifier'
