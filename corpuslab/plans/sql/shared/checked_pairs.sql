-- The distinct pairs that have both labels.
SELECT DISTINCT *, true_label = predicted_label AS correct
FROM label_pairs
WHERE correct IS NOT NULL
