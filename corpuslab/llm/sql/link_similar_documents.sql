-- Every pair of documents with a common shingle is compared, and the links are followed to the end.
WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id,
        regexp_extract_all(
            translate(
                coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
            ),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT row_id,
        unnest(list_transform(
            range(greatest(len(words) - 3, 1)),
            lambda i: concat_ws(' ', words[i + 1], words[i + 2], words[i + 3], words[i + 4])
        )) AS shingle
    FROM texts
    WHERE len(words) > 0
), sizes AS (
    SELECT row_id, count(shingle) AS size FROM texts LEFT JOIN shingles USING (row_id) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT pair.one, pair.other
    FROM (
        SELECT a.row_id AS one, b.row_id AS other, count(*) AS n_common
        FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.row_id <> b.row_id
        GROUP BY ALL
    ) pair
    JOIN sizes a ON a.row_id = pair.one
    JOIN sizes b ON b.row_id = pair.other
    WHERE 100 * n_common >= 85 * (a.size + b.size - n_common)
), reached (row_id, doc_id) AS (
    SELECT row_id, doc_id FROM texts
    UNION
    SELECT other, doc_id FROM reached JOIN links ON one = row_id
)
SELECT doc_id, size AS n_shingles,
    (SELECT min(doc_id) FROM reached WHERE reached.row_id = texts.row_id) AS component_id,
    (SELECT count(*) FROM links WHERE one = texts.row_id) AS n_links
FROM texts JOIN sizes USING (row_id)
