-- One row per feature row and feature; a value that is not finite is null.
SELECT target, feature, CASE WHEN isfinite(raw) THEN raw END AS value
FROM feature_rows UNPIVOT INCLUDE NULLS (raw FOR feature IN (COLUMNS('^feature_')))
