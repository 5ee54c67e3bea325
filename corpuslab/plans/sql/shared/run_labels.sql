-- The labels that each run has, as truth or as prediction.
-- uses: checked_pairs
SELECT DISTINCT run_id, unnest([true_label, predicted_label]) AS label FROM checked_pairs
