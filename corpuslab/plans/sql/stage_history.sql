-- The periods that each version spent in one stage.
-- uses: version_states
WITH moves AS (
    FROM version_states
    QUALIFY life = 'deleted'
        OR stage IS DISTINCT FROM lag(stage) OVER (PARTITION BY model_name, version ORDER BY step)
)
SELECT
    model_name,
    version,
    (row_number() OVER in_turn)::INTEGER AS period_no,
    stage,
    updated_at AS valid_from,
    lead(updated_at) OVER in_turn AS valid_to
FROM moves
WINDOW in_turn AS (PARTITION BY model_name, version ORDER BY step)
QUALIFY life = 'live'
