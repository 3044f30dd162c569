WITH durations AS (
    SELECT completion_week, agent_type, count(*) AS jobs,
           list_sort(list((epoch_us(completed_at) - epoch_us(started_at)) // 1000000)) AS seconds
    FROM {{job_spans}}
    WHERE completed_at IS NOT NULL
    GROUP BY ALL
)
SELECT completion_week AS week_start, agent_type, jobs,
       seconds[ceil(0.5 * jobs)::INT] AS p50_seconds, seconds[ceil(0.9 * jobs)::INT] AS p90_seconds,
       seconds[ceil(0.99 * jobs)::INT] AS p99_seconds
FROM durations
