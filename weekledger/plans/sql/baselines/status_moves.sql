-- Each visit to a status, up to its job's first completion, with the status that followed.
SELECT job_status, lead(job_status) OVER job
FROM {{job_status_history}}
WINDOW job AS (PARTITION BY job_id ORDER BY period_no)
QUALIFY count(*) FILTER (job_status = 'completed')
        OVER (job ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 0
