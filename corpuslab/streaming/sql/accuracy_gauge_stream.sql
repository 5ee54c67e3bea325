-- The newest accuracy of each model and version.
SELECT subject AS model_name, version, reading AS accuracy, event_time, event_id
FROM metric_events
WHERE metric = 'model_accuracy' AND isfinite(reading)
QUALIFY row_number() OVER (
    PARTITION BY subject, version ORDER BY event_time DESC, event_id DESC
) = 1
