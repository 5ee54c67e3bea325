-- Exact statistics of each numeric feature.
-- uses: feature_values
SELECT
    feature,
    count(value) AS n_values,
    avg(value) AS mean_value,
    stddev_samp(value) AS std_value,
    min(value) AS min_value,
    quantile_cont(value, 0.25) AS q25,
    quantile_cont(value, 0.5) AS q50,
    quantile_cont(value, 0.75) AS q75,
    max(value) AS max_value
FROM (SELECT 'feature_' || range AS feature FROM range(9))
LEFT JOIN feature_values USING (feature)
GROUP BY ALL
