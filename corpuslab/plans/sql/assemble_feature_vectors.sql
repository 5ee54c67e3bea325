-- Each feature row as a vector, and whether it can be trained on.
WITH vectors AS (SELECT row_id, target, [*COLUMNS('^feature_')] AS features FROM feature_rows)
SELECT
    *,
    coalesce(target BETWEEN 0 AND 3, false)
    AND len([x FOR x IN features IF isfinite(x)]) = len(features) AS usable
FROM vectors
