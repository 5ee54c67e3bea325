-- Counter events per 15 seconds, without those that arrived over 200 hours late.
-- uses: counter_events
SELECT
    time_bucket(INTERVAL 15 SECOND, event_time) AS window_start,
    metric,
    subject,
    status,
    count(*) AS n_events
FROM counter_events
WHERE received_at <= event_time + INTERVAL 200 HOUR
GROUP BY ALL
