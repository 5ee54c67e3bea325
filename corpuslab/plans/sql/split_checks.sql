-- Whether each uploaded file can be split.
-- uses: good_records
WITH classes AS (SELECT file_id, label, count(*) AS n FROM good_records GROUP BY ALL)
SELECT
    file_id,
    coalesce(sum(n), 0)::BIGINT AS n_rows,
    count(n)::INTEGER AS n_classes,
    coalesce(min(n), 0) AS smallest_class,
    n_rows - (n_rows + 4) // 5 AS n_train,
    (n_rows + 4) // 5 AS n_test,
    CASE
        WHEN n_rows = 0 THEN 'no_rows'
        WHEN smallest_class = 1 THEN 'class_too_small'
        WHEN n_train < n_classes OR n_test < n_classes THEN 'side_too_small'
        ELSE 'ok'
    END AS verdict
FROM dataset_files
LEFT JOIN classes USING (file_id)
GROUP BY file_id
