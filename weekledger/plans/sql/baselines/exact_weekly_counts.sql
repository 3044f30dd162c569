-- The counts that approx_weekly_facts estimates.
SELECT week_start, count(DISTINCT job_id) FILTER (is_start),
       count(DISTINCT job_id) FILTER (is_end), count(DISTINCT account_id)
FROM {{report_weeks}} LEFT JOIN {{standardised_events}} USING (week_start)
GROUP BY ALL ORDER BY ALL
