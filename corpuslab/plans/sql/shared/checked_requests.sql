-- Each request once, with its outcome and features.
WITH parsed AS MATERIALIZED (
    -- DuckDB also accepts trailing commas, NaN and Infinity, which strict JSON does not.
    SELECT
        *,
        CASE
            WHEN json_valid(body) AND NOT regexp_matches(
                regexp_replace(body, '"([^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf'
            ) THEN body
        END AS document
    FROM (SELECT DISTINCT * FROM inference_requests)
),
given AS MATERIALIZED (
    SELECT request_id, arg_max(type, id) AS kind, arg_max_null(value, id) AS list
    FROM parsed, json_each(document)
    WHERE key = 'features'
    GROUP BY request_id
),
numbers AS (
    SELECT
        *,
        [
            TRY_CAST(element AS DOUBLE) FOR element IN json_extract(list, '$[*]')
            IF json_type(element) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                AND isfinite(TRY_CAST(element AS DOUBLE))
        ] AS finite
    FROM given
)
SELECT
    request_id,
    requested_at,
    function_name,
    CASE
        WHEN body IS NULL THEN 'missing_body'
        WHEN document IS NULL THEN 'invalid_json'
        WHEN kind IS NULL THEN 'missing_features'
        WHEN kind <> 'ARRAY' THEN 'not_a_list'
        WHEN json_array_length(list) = 0 THEN 'empty_list'
        WHEN json_array_length(list) = 9 AND len(finite) = 9 THEN 'ok'
        ELSE 'bad_features'
    END AS outcome,
    CASE WHEN outcome = 'ok' THEN finite END AS features
FROM parsed
LEFT JOIN numbers USING (request_id)
