-- Hourly increases of the scraped counters.
WITH steps AS (
    SELECT
        *,
        lag(total) OVER (
            PARTITION BY instance_id, job, metric, subject, status ORDER BY scraped_at
        ) AS previous
    FROM (SELECT DISTINCT * FROM metric_samples WHERE total IS NOT NULL)
)
SELECT
    metric,
    subject,
    status,
    time_bucket(INTERVAL 1 HOUR, scraped_at) AS hour_start,
    sum(if(total < previous, total, coalesce(total - previous, 0)))::BIGINT AS increase,
    count(*) FILTER (total < previous) AS n_resets,
    count(*) AS n_samples
FROM steps
GROUP BY ALL
