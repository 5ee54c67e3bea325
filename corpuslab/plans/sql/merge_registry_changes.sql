-- The versions that are live after all changes.
-- uses: version_states
SELECT model_name, version, run_id, status, stage, created_at, updated_at, description
FROM version_states
WHERE replaced_at IS NULL AND life = 'live'
