-- Precision, recall and F1 per run and label, and their averages.
-- uses: checked_pairs, run_labels, run_accuracy
WITH scores AS (
    SELECT
        run_id,
        label::VARCHAR AS row_name,
        coalesce(avg(correct::INTEGER) FILTER (predicted_label = label), 0) AS precision_score,
        coalesce(avg(correct::INTEGER) FILTER (true_label = label), 0) AS recall_score,
        coalesce(
            2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0
        ) AS f1_score,
        count(*) FILTER (true_label = label) AS support
    FROM run_labels
    JOIN checked_pairs USING (run_id)
    GROUP BY run_id, label
)
FROM scores
UNION ALL
SELECT run_id, 'macro avg', avg(COLUMNS('_score$')), sum(support)::BIGINT
FROM scores
GROUP BY run_id
UNION ALL
SELECT
    run_id,
    'weighted avg',
    sum(COLUMNS('_score$') * support) / sum(support),
    sum(support)::BIGINT
FROM scores
GROUP BY run_id
UNION ALL
SELECT run_id, 'accuracy', accuracy, accuracy, accuracy, n_pairs FROM run_accuracy
