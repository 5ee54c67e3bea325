-- Hourly error rates, and those of the last 24 hours.
-- uses: counter_events
WITH hours AS (
    SELECT
        metric,
        subject,
        time_bucket(INTERVAL 1 HOUR, event_time) AS hour_start,
        count(*) AS n_events,
        count(*) FILTER (status = 'error') AS n_errors
    FROM counter_events
    WHERE status IN ('success', 'error')
    GROUP BY ALL
)
SELECT
    *,
    n_errors / n_events AS error_rate,
    sum(n_errors) OVER last_day / sum(n_events) OVER last_day AS error_rate_24h
FROM hours
WINDOW last_day AS (
    PARTITION BY metric, subject ORDER BY hour_start RANGE INTERVAL 23 HOUR PRECEDING
)
