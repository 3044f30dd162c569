-- Started jobs for every account and calendar week, zeros included.
WITH counts AS (
    SELECT account_id, week_start, count(DISTINCT job_id) AS jobs
    FROM {{events}}
    WHERE is_start AND account_id IS NOT NULL
    GROUP BY ALL
), spine AS (
    SELECT account_id,
           unnest(range(DATE '2023-12-10', DATE '2026-02-22', INTERVAL 7 DAY))::DATE AS week_start
    FROM (SELECT DISTINCT account_id FROM counts)
)
SELECT account_id, week_start, coalesce(jobs, 0) AS jobs_started
FROM spine LEFT JOIN counts USING (account_id, week_start)
