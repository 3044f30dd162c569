WITH events AS {{events}}, entries AS (
    SELECT job_id, name[:-9] AS stage, min(event_timestamp) AS entered_at,
           min(week_start) AS week_start
    FROM events
    WHERE regexp_full_match(name, '\w+_started') AND NOT starts_with(name, 'job_')
      AND job_id IS NOT NULL
    GROUP BY ALL
), spans AS (
    SELECT s.week_start, stage, s.job_id,
           (epoch_us(min(e.event_timestamp)) - epoch_us(min(entered_at))) // 1000000 AS seconds
    FROM entries s
    LEFT JOIN events e ON e.job_id = s.job_id AND e.name = stage || '_completed'
                      AND e.event_timestamp >= entered_at
    GROUP BY ALL
)
SELECT week_start, stage, count(*) AS jobs_entered, count(seconds) AS jobs_finished,
       list_sort(list(seconds))[ceil(0.5 * count(seconds))::INT] AS p50_seconds,
       list_sort(list(seconds))[ceil(0.9 * count(seconds))::INT] AS p90_seconds
FROM spans
GROUP BY week_start, stage
