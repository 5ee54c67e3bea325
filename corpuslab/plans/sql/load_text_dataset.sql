-- The labelled and cleaned texts of the uploaded files.
-- uses: good_records, missing_markers
WITH texts AS (
    SELECT file_id, label, fields[list_position(column_names, 'text')] AS field
    FROM good_records
    WHERE mode = 'text'
),
present AS (
    SELECT file_id, label, CASE WHEN field NOT IN (FROM missing_markers) THEN field END AS raw_text
    FROM texts
)
SELECT
    *,
    trim(regexp_replace(
        regexp_replace(lower(coalesce(raw_text, '')), '[\t-\r\x1c-\x1f\x{85}\p{Z}]+', ' ', 'g'),
        '[^a-z0-9 .,!?;:]', '', 'g'
    )) AS clean_text
FROM present
