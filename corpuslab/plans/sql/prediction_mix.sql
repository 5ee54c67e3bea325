-- The classes that each model predicted per day.
-- uses: ingest_log_lines, class_names
WITH records AS (
    SELECT *, timezone('UTC', logged_at)::DATE AS log_day
    FROM ingest_log_lines
    WHERE event = 'Prediction made' AND prediction IS NOT NULL
)
SELECT
    model_name,
    log_day,
    prediction,
    coalesce(name, 'Unknown') AS category_name,
    count(*) AS n_predictions,
    count(*) / sum(count(*)) OVER (PARTITION BY model_name, log_day) AS share,
    avg(confidence) AS mean_confidence
FROM records
LEFT JOIN class_names ON code = prediction
GROUP BY model_name, log_day, prediction, name
