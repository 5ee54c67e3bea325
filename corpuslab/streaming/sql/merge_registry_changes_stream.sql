-- Every version ever known, after all changes.
-- uses: version_states
SELECT model_name, version, stage, life = 'deleted' AS deleted, updated_at
FROM version_states
WHERE replaced_at IS NULL
