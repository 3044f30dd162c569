WITH numbered AS (
    SELECT *, (count(*) FILTER (is_start)
               OVER (PARTITION BY job_id ORDER BY event_timestamp, raw_event_id))::INT AS attempt_no
    FROM {{events}}
    WHERE job_id IS NOT NULL
)
SELECT job_id, attempt_no, min(event_timestamp) AS started_at,
       max(event_timestamp) AS last_event_at,
       count(*) AS events,
       CASE WHEN bool_or(is_end) THEN 'completed' WHEN count(error) > 0 THEN 'errored'
            ELSE 'open' END AS outcome,
       attempt_no < max(attempt_no) OVER (PARTITION BY job_id) AS was_retried
FROM numbered
WHERE attempt_no > 0
GROUP BY job_id, attempt_no
