-- The periods in which a target missed scrapes.
WITH steps AS (
    SELECT
        instance_id,
        job,
        lag(scraped_at) OVER (PARTITION BY instance_id, job ORDER BY scraped_at) AS gap_start,
        scraped_at AS gap_end,
        (epoch_us(gap_end) - epoch_us(gap_start))
        / CASE job WHEN 'trainer' THEN 10e6 WHEN 'scorer' THEN 30e6 ELSE 15e6 END AS intervals
    FROM (SELECT DISTINCT instance_id, job, scraped_at FROM metric_samples)
)
SELECT * EXCLUDE (intervals), floor(intervals + 0.5)::BIGINT - 1 AS missed_scrapes
FROM steps
WHERE intervals > 1.5
