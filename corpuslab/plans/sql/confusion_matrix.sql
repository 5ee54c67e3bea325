-- Every cell of each run's confusion matrix.
-- uses: checked_pairs, run_labels
SELECT run_id, true_label, predicted_label, count(article_id) AS n_pairs
FROM run_labels AS truths(run_id, true_label)
JOIN run_labels AS guesses(run_id, predicted_label) USING (run_id)
LEFT JOIN checked_pairs USING (run_id, true_label, predicted_label)
GROUP BY ALL
