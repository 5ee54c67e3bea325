-- Each model's Staging version against its Production version.
-- uses: checked_pairs
WITH contenders AS (
    SELECT
        model_name,
        max(version) FILTER (stage = 'Staging') AS staging_version,
        max(version) FILTER (stage = 'Production') AS production_version,
        arg_max_null(run_id, version) FILTER (stage = 'Staging') AS staging_run,
        arg_max_null(run_id, version) FILTER (stage = 'Production') AS production_run
    FROM model_versions
    GROUP BY model_name
    HAVING staging_version IS NOT NULL AND production_version IS NOT NULL
),
shared AS (
    SELECT model_name, staging.correct AS staging_right, production.correct AS production_right
    FROM contenders
    JOIN checked_pairs AS staging ON staging.run_id = staging_run
    JOIN checked_pairs AS production
        ON production.run_id = production_run AND production.article_id = staging.article_id
)
SELECT
    model_name,
    staging_version,
    production_version,
    count(staging_right) AS n_shared,
    count(*) FILTER (staging_right AND NOT production_right) AS only_staging_right,
    count(*) FILTER (production_right AND NOT staging_right) AS only_production_right,
    avg(staging_right::INTEGER) AS staging_accuracy,
    avg(production_right::INTEGER) AS production_accuracy
FROM contenders
LEFT JOIN shared USING (model_name)
GROUP BY ALL
