WITH steps AS (
    SELECT job_id, job_status AS from_status,
           lead(job_status) OVER (PARTITION BY job_id ORDER BY period_no) AS to_status,
           (epoch_us(valid_to) - epoch_us(valid_from)) // 1000000 AS stay
    FROM {{job_status_history}}
)
SELECT from_status, to_status, count(*) AS moves, count(DISTINCT job_id) AS jobs,
       count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share,
       list_sort(list(stay))[(count(*) + 1) // 2] AS median_stay_seconds
FROM steps
WHERE to_status IS NOT NULL
GROUP BY from_status, to_status
