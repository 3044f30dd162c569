-- Each job's earliest start and the earliest completion from then on.
WITH events AS {{events}}, starts AS (
    SELECT job_id, event_timestamp AS started_at, week_start, agent_type
    FROM events
    WHERE is_start AND job_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY event_timestamp, raw_event_id) = 1
)
SELECT s.*, min(e.event_timestamp) AS completed_at, min(e.week_start) AS completion_week
FROM starts s
LEFT JOIN (FROM events WHERE is_end) e ON e.job_id = s.job_id AND e.event_timestamp >= started_at
GROUP BY ALL
