-- Each day's mean request against the training rows.
-- uses: checked_requests, assemble_feature_vectors
WITH training AS (
    SELECT place, avg(value) AS train_mean, stddev_samp(value) AS train_std
    FROM (
        SELECT unnest(features) AS value, generate_subscripts(features, 1) AS place
        FROM assemble_feature_vectors
        WHERE usable
    )
    GROUP BY place
),
daily AS (
    SELECT
        timezone('UTC', requested_at)::DATE AS request_day,
        place,
        count(*) AS n_requests,
        avg(value) AS request_mean
    FROM (
        SELECT requested_at, unnest(features) AS value, generate_subscripts(features, 1) AS place
        FROM checked_requests
    )
    GROUP BY ALL
)
SELECT
    request_day,
    'feature_' || (place - 1) AS feature,
    n_requests,
    request_mean,
    train_mean,
    train_std,
    (request_mean - train_mean) / nullif(train_std, 0) AS shift
FROM daily
LEFT JOIN training USING (place)
