-- The typed records among the log lines.
WITH parsed AS MATERIALIZED (
    -- DuckDB also accepts trailing commas, NaN and Infinity, which strict JSON does not.
    SELECT DISTINCT line_id, instance_id, line
    FROM log_lines
    WHERE json_valid(line) AND NOT regexp_matches(
        regexp_replace(line, '"([^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf'
    )
),
fields AS MATERIALIZED (
    SELECT
        line_id,
        instance_id,
        key,
        arg_max(type, id) AS kind,
        arg_max_null(value, id) ->> '$' AS text
    FROM parsed, json_each(line)
    WHERE key IS NOT NULL
    GROUP BY line_id, instance_id, key
),
typed AS MATERIALIZED (
    SELECT
        line_id,
        instance_id,
        map_from_entries(list((key, text)) FILTER (kind = 'VARCHAR')) AS strings,
        map_from_entries(list((key, TRY_CAST(text AS DOUBLE))) FILTER (
            kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND isfinite(TRY_CAST(text AS DOUBLE))
        )) AS numbers,
        map_from_entries(
            list((key, TRY_CAST(text AS BIGINT))) FILTER (kind IN ('BIGINT', 'UBIGINT'))
        ) AS integers
    FROM fields
    GROUP BY ALL
)
SELECT
    line_id,
    instance_id,
    TRY_CAST(strings['timestamp'] AS TIMESTAMPTZ) AS logged_at,
    strings['event'] AS event,
    strings['level'] AS level,
    strings['logger'] AS logger,
    strings['function'] AS called_function,
    strings['function_name'] AS function_name,
    strings['model_name'] AS model_name,
    strings['version'] AS version,
    strings['model_type'] AS model_type,
    strings['operation'] AS operation,
    strings['bucket'] AS bucket,
    strings['key'] AS object_key,
    strings['error'] AS error,
    numbers['execution_time'] AS execution_time,
    numbers['training_time'] AS training_time,
    numbers['accuracy'] AS accuracy,
    numbers['confidence'] AS confidence,
    integers['prediction'] AS prediction,
    integers['features_count'] AS features_count,
    integers['dataset_size'] AS dataset_size,
    integers['file_size'] AS file_size,
    integers['event_size'] AS event_size,
    integers['memory_used'] AS memory_used,
    integers['args_count'] AS args_count
FROM typed
WHERE event IS NOT NULL AND logged_at IS NOT NULL AND regexp_full_match(
    strings['timestamp'], '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?Z'
)
