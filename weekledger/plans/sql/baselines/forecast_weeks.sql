-- The weeks that account_jobs_forecast predicts, with their started jobs and baseline.
SELECT account_id, week_start, jobs_started,
       avg(jobs_started) FILTER (week BETWEEN -4 AND -1) OVER account
FROM (SELECT *, (week_start - DATE '2026-01-25') // 7 AS week FROM {{account_week_starts}})
WINDOW account AS (PARTITION BY account_id)
QUALIFY week >= 0 AND sum(jobs_started) FILTER (week BETWEEN -8 AND -1) OVER account > 0
