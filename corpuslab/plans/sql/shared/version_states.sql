-- The state of each version at the start (step 0) and after each applied change, taken in turn.
WITH RECURSIVE changes AS (
    SELECT
        * EXCLUDE (stage),
        [
            name FOR name IN ['None', 'Staging', 'Production', 'Archived']
            IF lower(name) = lower(stage) AND strlen(name) = strlen(stage)
        ][1] AS stage,
        row_number() OVER (PARTITION BY model_name, version ORDER BY changed_at, change_id) AS step
    FROM (SELECT DISTINCT * FROM registry_changes)
),
states AS (
    SELECT
        model_name, version, 0::BIGINT AS step, status IS NOT NULL AS applied,
        if(status IS NULL, 'unknown', 'live') AS life,
        run_id, status, stage, created_at, updated_at, description
    FROM model_versions
    FULL JOIN (SELECT DISTINCT model_name, version FROM changes) USING (model_name, version)
    UNION ALL
    SELECT
        model_name, version, c.step, registers OR moves OR deletes,
        CASE WHEN registers THEN 'live' WHEN deletes THEN 'deleted' ELSE s.life END,
        if(registers, c.run_id, s.run_id),
        if(registers, 'READY', s.status),
        CASE WHEN registers THEN 'None' WHEN moves THEN c.stage ELSE s.stage END,
        if(registers, c.changed_at, s.created_at),
        if(registers OR moves OR deletes, c.changed_at, s.updated_at),
        if(registers, c.description, s.description)
    FROM (
        SELECT
            model_name, version, s, c,
            c.action = 'register' AND s.life = 'unknown' AS registers,
            c.action = 'transition' AND s.life = 'live' AND c.stage IS NOT NULL AS moves,
            c.action = 'delete' AND s.life = 'live' AS deletes
        FROM states AS s
        JOIN changes AS c USING (model_name, version)
        WHERE c.step = s.step + 1
    )
)
SELECT *, lead(updated_at) OVER (PARTITION BY model_name, version ORDER BY step) AS replaced_at
FROM states
WHERE applied
