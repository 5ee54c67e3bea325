-- Every checked prediction with its class names.
-- uses: class_names
SELECT DISTINCT
    label_pairs.*,
    coalesce(truth.name, 'Unknown') AS true_category,
    coalesce(guess.name, 'Unknown') AS predicted_category,
    coalesce(true_label = predicted_label, false) AS correct
FROM label_pairs
LEFT JOIN class_names AS truth ON truth.code = true_label
LEFT JOIN class_names AS guess ON guess.code = predicted_label
