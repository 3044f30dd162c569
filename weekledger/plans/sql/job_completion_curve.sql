WITH known AS (
    FROM raw_agent_events
    WHERE event_timestamp::DATE BETWEEN DATE '2020-01-01' AND DATE '2026-02-27'
), ages AS (
    WITH raw_agent_events AS (FROM known)
    SELECT agent_type, completed_at,
           (epoch_us(coalesce(completed_at, TIMESTAMP '2026-02-28')) - epoch_us(started_at))
               // 3600000000 AS hour
    FROM {{job_spans}}
), steps AS (
    SELECT agent_type, hour,
           (SELECT count(*) FROM ages other
            WHERE other.agent_type IS NOT DISTINCT FROM ages.agent_type
              AND other.hour >= ages.hour) AS running,
           count(*) AS completed
    FROM ages
    WHERE completed_at IS NOT NULL
    GROUP BY agent_type, hour
)
SELECT *, 1 - product(1 - completed / running) OVER (PARTITION BY agent_type ORDER BY hour) AS share
FROM steps
