-- Exact statistics of each text feature per class.
-- uses: prepare_corpus
WITH numbers AS (
    SELECT category, COLUMNS('_length$|_count$|_ratio$')::DOUBLE FROM prepare_corpus
),
finite AS (
    SELECT category, feature, CASE WHEN isfinite(raw) THEN raw END AS value
    FROM numbers UNPIVOT INCLUDE NULLS (raw FOR feature IN (COLUMNS(* EXCLUDE (category))))
)
SELECT
    category,
    feature,
    count(value) AS n_values,
    avg(value) AS mean_value,
    stddev_samp(value) AS std_value,
    min(value) AS min_value,
    quantile_cont(value, 0.25) AS q25,
    quantile_cont(value, 0.5) AS q50,
    quantile_cont(value, 0.75) AS q75,
    max(value) AS max_value
FROM finite
GROUP BY ALL
