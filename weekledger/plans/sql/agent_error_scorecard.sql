WITH agents AS (
    SELECT agent_id, agent_type, count(*) AS events, count(error) AS errors
    FROM {{events}}
    WHERE agent_id IS NOT NULL AND agent_type IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT *, sum(events) OVER peers AS peer_events, sum(errors) OVER peers AS peer_errors,
           (errors + peer_errors) / (events + peer_events) AS pooled
    FROM agents
    WINDOW peers AS (PARTITION BY agent_type
                     ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
)
SELECT agent_id, agent_type, events, errors, peer_errors / peer_events * events AS expected_errors,
       (errors / events - peer_errors / peer_events)
           / nullif(sqrt(pooled * (1 - pooled) * (1 / events + 1 / peer_events)), 0) AS score,
       (score >= 4 AND errors >= 5) IS TRUE AS is_suspect
FROM compared
