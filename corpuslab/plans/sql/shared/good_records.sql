-- The records of usable files that have a class and no more fields than their header.
-- uses: csv_lines, dataset_shapes
WITH records AS (
    SELECT
        *,
        fields[list_position(column_names, if(mode = 'text', 'category', 'target'))] AS label_text
    FROM csv_lines
    JOIN dataset_shapes USING (file_id)
    WHERE line_no > 1 AND mode IN ('text', 'features') AND len(fields) <= n_columns
)
SELECT file_id, mode, column_names, fields, TRY_CAST(label_text[1] AS INTEGER) AS label
FROM records
WHERE label_text IN ('0', '1', '2', '3', '0.0', '1.0', '2.0', '3.0')
