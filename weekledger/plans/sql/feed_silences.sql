WITH moments AS (
    SELECT 'events' AS feed, event_timestamp FROM raw_agent_events
    UNION
    SELECT 'loc', event_timestamp FROM raw_agent_loc
)
SELECT feed, event_timestamp AS silent_since,
       lead(event_timestamp, 1, '2026-02-28') OVER (PARTITION BY feed ORDER BY event_timestamp)
           AS silent_until,
       (epoch_us(silent_until) - epoch_us(silent_since)) // 1000000 AS seconds,
       silent_until = '2026-02-28' AS is_open
FROM moments
WHERE event_timestamp >= '2020-01-01' AND event_timestamp < '2026-02-28'
QUALIFY seconds >= 6 * 3600
