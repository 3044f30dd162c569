SELECT week_start, agent_type, count(*) AS events, count(error) AS errors,
       count(*) FILTER (contains(lower(error), 'timeout')) AS timeouts,
       count(DISTINCT job_id) AS jobs,
       count(DISTINCT job_id) FILTER (error IS NOT NULL) AS jobs_with_errors,
       count(DISTINCT account_id) FILTER (error IS NOT NULL) AS accounts_with_errors,
       round(1000 * errors / count(*)) / 10 AS error_rate_pct
FROM {{events}}
GROUP BY week_start, agent_type
