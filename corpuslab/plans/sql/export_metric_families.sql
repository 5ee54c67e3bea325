-- The current samples of all five metric families.
-- uses: counter_events, accuracy_gauge_stream, training_time_histogram
SELECT metric AS sample_name, subject, status AS label, count(*)::DOUBLE AS sample_value
FROM counter_events
GROUP BY ALL
UNION ALL
SELECT 'model_accuracy', model_name, version, accuracy FROM accuracy_gauge_stream
UNION ALL
SELECT 'model_training_seconds_bucket', model_type, upper_bound, sum(bucket_count)
FROM training_time_histogram
GROUP BY ALL
UNION ALL
SELECT
    unnest(['model_training_seconds_count', 'model_training_seconds_sum']),
    model_type,
    NULL,
    unnest([sum(n_readings), sum(sum_seconds)])
FROM training_time_histogram
WHERE upper_bound = '+Inf'
GROUP BY model_type
