-- The labelled feature vectors of the uploaded files.
-- uses: good_records
WITH vectors AS (
    SELECT
        file_id,
        label,
        [
            fields[i] FOR i IN range(1, len(column_names) + 1)
            IF prefix(column_names[i], 'feature_')
                AND list_position(column_names, column_names[i]) = i
        ] AS texts
    FROM good_records
    WHERE mode = 'features'
)
SELECT
    file_id,
    label,
    [
        CASE
            WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                AND isfinite(TRY_CAST(text AS DOUBLE)) THEN TRY_CAST(text AS DOUBLE)
        END
        FOR text IN texts
    ] AS features
FROM vectors
