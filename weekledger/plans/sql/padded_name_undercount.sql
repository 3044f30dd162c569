WITH named AS (
    SELECT *, name IN ('job_started', 'job start', 'started') AS names_start,
           name IN ('job_finished', 'job complete', 'completed') AS names_end
    FROM {{events}}
)
SELECT week_start, count(DISTINCT job_id) FILTER (is_start) AS jobs_started,
       count(DISTINCT job_id) FILTER (names_start) AS jobs_started_trimmed,
       count(DISTINCT job_id) FILTER (is_end) AS jobs_completed,
       count(DISTINCT job_id) FILTER (names_end) AS jobs_completed_trimmed,
       count(*) FILTER (names_start <> is_start OR names_end <> is_end) AS padded_events
FROM named
GROUP BY ALL
