-- The outcome of every request.
-- uses: checked_requests
SELECT
    request_id,
    outcome,
    CASE outcome
        WHEN 'missing_body' THEN 'Input validation failed: Missing ''body'' in event'
        WHEN 'invalid_json' THEN 'Invalid JSON in request body'
        WHEN 'missing_features' THEN 'Input validation failed: Missing ''features'' in input data'
        WHEN 'not_a_list' THEN 'Input validation failed: Features must be a list'
        WHEN 'empty_list' THEN 'Prediction failed: Features list cannot be empty'
        WHEN 'bad_features' THEN 'Prediction failed'
    END AS error,
    features
FROM checked_requests
