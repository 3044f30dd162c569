SELECT week_start, count(*) FILTER (NOT is_late) AS on_time_events,
       count(*) FILTER (is_late) AS late_events, max(ingested_at) FILTER (is_late) AS last_late_at
FROM (SELECT *, (ingested_at >= week_start + 7) IS TRUE AS is_late FROM {{events}})
GROUP BY week_start
