SELECT window_start, agent_type, count(*) AS events, count(error) AS errors,
       count(*) FILTER (contains(lower(error), 'timeout')) AS timeouts
FROM (SELECT *, time_bucket(INTERVAL 15 MINUTE, event_timestamp)
                - to_minutes(unnest([0, 15, 30, 45]))
                AS window_start
      FROM {{events}})
GROUP BY ALL
HAVING errors > 0
