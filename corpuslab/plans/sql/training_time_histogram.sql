-- The daily cumulative histogram of training seconds.
WITH against_bounds AS (
    SELECT
        *,
        unnest([
            '0.005', '0.01', '0.025', '0.05', '0.075', '0.1', '0.25', '0.5', '0.75', '1.0', '2.5',
            '5.0', '7.5', '10.0', '+Inf'
        ]) AS upper_bound
    FROM (SELECT DISTINCT * FROM metric_events)
    WHERE metric = 'model_training_seconds' AND isfinite(reading)
)
SELECT
    subject AS model_type,
    timezone('UTC', event_time)::DATE AS event_day,
    upper_bound,
    count(*) FILTER (reading <= upper_bound::DOUBLE) AS bucket_count,
    count(*) AS n_readings,
    sum(reading) AS sum_seconds
FROM against_bounds
GROUP BY ALL
