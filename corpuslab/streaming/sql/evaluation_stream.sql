-- Accuracy and macro F1 of each run.
-- uses: run_accuracy, class_report
SELECT run_id, n_pairs, accuracy, f1_score AS macro_f1
FROM run_accuracy
JOIN class_report USING (run_id)
WHERE row_name = 'macro avg'
