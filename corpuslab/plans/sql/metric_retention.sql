-- What a retention of 200 hours keeps of each series.
WITH samples AS (
    SELECT DISTINCT *, scraped_at > max(scraped_at) OVER () - INTERVAL 200 HOUR AS kept
    FROM metric_samples
)
SELECT
    instance_id,
    job,
    metric,
    subject,
    status,
    count(*) FILTER (kept) AS n_kept,
    count(*) FILTER (NOT kept) AS n_dropped,
    min(scraped_at) FILTER (kept) AS oldest_kept,
    max(scraped_at) FILTER (kept) AS newest_kept
FROM samples
GROUP BY ALL
