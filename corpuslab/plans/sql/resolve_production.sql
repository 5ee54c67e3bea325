-- Each model's highest Production version.
-- uses: run_table
WITH serving AS (
    SELECT DISTINCT ON (model_name) model_name, version, run_id
    FROM model_versions
    WHERE stage = 'Production'
    ORDER BY version DESC
)
SELECT
    model_name,
    'models:/' || model_name || '/Production' AS model_uri,
    version IS NOT NULL AS found,
    version,
    run_id,
    dataset_source,
    accuracy
FROM (SELECT DISTINCT model_name FROM model_versions)
LEFT JOIN serving USING (model_name)
LEFT JOIN run_table USING (run_id)
