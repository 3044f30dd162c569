WITH changes AS (
    SELECT *, job_status IS DISTINCT FROM
              lag(job_status) OVER (PARTITION BY job_id ORDER BY event_timestamp, raw_event_id)
              AS opens
    FROM {{events}}
    WHERE job_id IS NOT NULL AND job_status IS NOT NULL
), numbered AS (
    SELECT *, (sum(opens::INT)
               OVER (PARTITION BY job_id ORDER BY event_timestamp, raw_event_id))::INT
              AS period_no
    FROM changes
)
SELECT job_id, period_no, job_status, min(event_timestamp) AS valid_from,
       lead(min(event_timestamp)) OVER (PARTITION BY job_id ORDER BY period_no) AS valid_to,
       count(*) AS events, valid_to IS NULL AS is_current
FROM numbered
GROUP BY job_id, period_no, job_status
