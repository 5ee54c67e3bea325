-- The accuracy that each run logged, against the one it reached later.
-- uses: run_accuracy, run_table
SELECT
    run_id,
    n_pairs,
    run_accuracy.accuracy AS checked_accuracy,
    run_table.accuracy AS logged_accuracy,
    checked_accuracy / nullif(logged_accuracy, 0) AS accuracy_ratio
FROM run_accuracy
LEFT JOIN run_table USING (run_id)
