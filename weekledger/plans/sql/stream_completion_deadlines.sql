WITH events AS {{events}}
SELECT s.raw_event_id, s.job_id, s.event_timestamp AS started_at,
       min(c.event_timestamp) AS completed_at,
       (epoch_us(completed_at) - epoch_us(started_at)) // 1000000 AS seconds,
       completed_at IS NULL AS missed
FROM (FROM events WHERE is_start AND job_id IS NOT NULL) s
LEFT JOIN (FROM events WHERE is_end) c ON c.job_id = s.job_id
    AND c.event_timestamp BETWEEN s.event_timestamp AND s.event_timestamp + INTERVAL 24 HOUR
GROUP BY s.raw_event_id, s.job_id, s.event_timestamp
