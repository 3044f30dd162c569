WITH counts AS (
    SELECT week_start, grouping(agent_type) = 1 AS is_total, agent_type,
           count(DISTINCT job_id) FILTER (is_start) AS jobs_started,
           count(DISTINCT job_id) FILTER (is_end) AS jobs_completed,
           count(DISTINCT account_id) AS active_accounts
    FROM {{report_weeks}} LEFT JOIN {{events}} USING (week_start)
    GROUP BY GROUPING SETS ((week_start, agent_type), (week_start))
    HAVING grouping(agent_type) = 1 OR count(raw_event_id) > 0
)
SELECT new.*, round(1000 * (new.jobs_started - old.jobs_started) / nullif(old.jobs_started, 0)) / 10
           AS jobs_started_pct
FROM counts new
LEFT JOIN counts old ON old.week_start = new.week_start - 7 AND old.is_total = new.is_total
                    AND old.agent_type IS NOT DISTINCT FROM new.agent_type
