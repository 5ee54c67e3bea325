-- Running totals of the counters every 30 seconds.
-- uses: counter_events
WITH windows AS (
    SELECT
        metric,
        subject,
        status,
        time_bucket(INTERVAL 30 SECOND, event_time) + INTERVAL 30 SECOND AS window_end,
        count(*) AS n_events
    FROM counter_events
    GROUP BY ALL
)
SELECT
    *,
    (sum(n_events) OVER (
        PARTITION BY metric, subject, status ORDER BY window_end
    ))::BIGINT AS running_total
FROM windows
