WITH months AS (
    SELECT account_id, date_trunc('month', event_date)::DATE AS month_start, agent_type,
           count(*) AS jobs, sum(metered_amount) AS lines
    FROM {{agent_loc}} LEFT JOIN {{job_accounts}} USING (job_id)
    WHERE job_id IS NOT NULL
    GROUP BY ALL
)
SELECT account_id, month_start, agent_type, jobs, lines::DOUBLE AS metered_lines,
       (sum(lines) OVER (PARTITION BY account_id, agent_type, year(month_start)
                         ORDER BY month_start))::DOUBLE AS ytd_metered_lines
FROM months
