-- The unquoted fields of every line of each well-formed file; line 1 is the header.
WITH cut AS (
    -- A piece is a field with the comma or line end after it.
    SELECT
        file_id,
        regexp_replace(body, '^\x{feff}', '') || chr(13) || chr(10) AS text,
        regexp_extract_all(text, '("([^"]|"")*"|[^",\r\n]*)(,|\r?\n)') AS pieces
    FROM dataset_files
),
pieces AS (
    SELECT file_id, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place
    FROM cut
    WHERE array_to_string(pieces, '') = text
),
fields AS (
    SELECT
        file_id,
        place,
        regexp_replace(piece, '(,|\r?\n)$', '') AS field,
        count(*) FILTER (suffix(piece, chr(10))) OVER (
            PARTITION BY file_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS line
    FROM pieces
)
SELECT
    file_id,
    row_number() OVER (PARTITION BY file_id ORDER BY line) AS line_no,
    list(if(prefix(field, '"'), replace(field[2:-2], '""', '"'), field) ORDER BY place) AS fields
FROM fields
GROUP BY file_id, line
HAVING list(field) <> ['']
