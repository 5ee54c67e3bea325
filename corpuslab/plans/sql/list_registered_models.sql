-- Each model's newest version per stage.
WITH stages AS (
    SELECT
        model_name,
        stage,
        max(version) AS latest_version,
        arg_max_null(run_id, version) AS run_id,
        count(*) AS n_versions
    FROM model_versions
    GROUP BY ALL
),
models AS (
    SELECT
        model_name,
        min(created_at) AS model_created_at,
        max(updated_at) AS model_updated_at,
        arg_max(description, version) AS description
    FROM model_versions
    GROUP BY ALL
)
FROM stages JOIN models USING (model_name)
