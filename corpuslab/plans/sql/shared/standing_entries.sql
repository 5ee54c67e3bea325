-- The valid entry that stands for each run, kind and name: a param's first, otherwise the last.
WITH valid AS (
    SELECT DISTINCT *
    FROM run_entries
    WHERE entry_value IS NOT NULL AND (
        kind <> 'metric'
        OR regexp_full_match(entry_value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(TRY_CAST(entry_value AS DOUBLE))
    )
)
SELECT
    *,
    CASE WHEN kind = 'metric' THEN TRY_CAST(entry_value AS DOUBLE) END AS metric_value,
    count(*) OVER same_name AS n_entries
FROM valid
WINDOW same_name AS (PARTITION BY run_id, kind, entry_name)
QUALIFY row_number() OVER (same_name ORDER BY logged_at, entry_id)
    = if(kind = 'param', 1, n_entries)
