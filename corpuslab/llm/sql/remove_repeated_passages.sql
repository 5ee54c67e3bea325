-- Every 200-byte window is listed and counted. Texts are written in hex, two characters per byte.
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, hex(coalesce(text, '')) AS digits,
        strlen(coalesce(text, '')) AS n_bytes
    FROM documents
), windows AS (
    SELECT row_id, start, md5_number(encode(digits)[2 * start + 1:2 * start + 400]) AS content
    FROM (SELECT *, unnest(range(n_bytes - 199)) AS start FROM texts)
), repeated AS (
    SELECT row_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY content) > 1
), gaps AS (
    -- What lies before each repeated window, and before the end of the text.
    SELECT row_id, is_end, start AS gap_end,
        lag(start + 200) OVER (PARTITION BY row_id ORDER BY start) AS gap_start
    FROM (
        SELECT row_id, start, false AS is_end FROM repeated
        UNION ALL
        SELECT row_id, n_bytes, true FROM texts
    )
    QUALIFY gap_start IS NULL OR gap_start < gap_end
), kept AS (
    SELECT row_id, count(*) FILTER (NOT is_end) AS n_spans,
        string_agg(digits[2 * coalesce(gap_start, 0) + 1:2 * gap_end], '' ORDER BY gap_end) AS rest
    FROM gaps JOIN texts USING (row_id)
    GROUP BY row_id
)
SELECT doc_id, n_bytes, n_bytes - strlen(rest) // 2 AS n_removed, n_spans,
    sha256(unhex(rest)) AS kept_sha256
FROM texts JOIN kept USING (row_id)
