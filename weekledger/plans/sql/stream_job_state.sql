SELECT job_id,
       last(e.job_status ORDER BY event_timestamp, raw_event_id) FILTER (e.job_status IS NOT NULL)
           AS job_status,
       max(event_timestamp) FILTER (e.job_status IS NOT NULL) AS status_at,
       min(event_timestamp) FILTER (is_start) AS first_started_at,
       max(event_timestamp) FILTER (is_end) AS last_completed_at,
       count(*) AS events, count(error) AS errors
FROM {{events}} e
WHERE job_id IS NOT NULL
GROUP BY job_id
