-- The mode, size and header of each uploaded file.
-- uses: csv_lines
WITH files AS (
    SELECT file_id, arg_min(fields, line_no) AS header, count(*) - 1 AS n_rows
    FROM csv_lines
    GROUP BY file_id
)
SELECT
    file_id,
    CASE
        WHEN header IS NULL THEN 'malformed'
        WHEN 'text' IN header AND 'category' IN header THEN 'text'
        WHEN 'text' NOT IN header AND 'target' IN header
            AND list_bool_or([prefix(name, 'feature_') FOR name IN header]) THEN 'features'
        ELSE 'unusable'
    END AS mode,
    n_rows,
    len(header)::INTEGER AS n_columns,
    n_rows || 'x' || len(header) AS shape,
    header AS column_names
FROM dataset_files
LEFT JOIN files USING (file_id)
