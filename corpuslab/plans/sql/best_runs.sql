-- The most accurate run of each experiment.
-- uses: standing_entries
SELECT
    experiment,
    first(run_id ORDER BY metric_value DESC, run_id) AS best_run_id,
    max(metric_value) AS best_accuracy,
    count(*) AS n_runs,
    avg(metric_value) AS mean_accuracy
FROM standing_entries
WHERE kind = 'metric' AND entry_name = 'accuracy'
GROUP BY experiment
