-- The labelled counters of each machine.
-- uses: counter_events
SELECT instance_id, metric, subject, status, count(*) AS total, max(event_time) AS last_event_time
FROM counter_events
GROUP BY ALL
