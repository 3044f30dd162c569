-- Exact weekly facts from the relations fact_days, fact_events and fact_loc of the outer statement.
SELECT d.week_id, d.year, d.week_start,
       count(DISTINCT e.job_id) FILTER (is_start) AS jobs_started,
       count(DISTINCT e.job_id) FILTER (is_end) AS jobs_completed,
       count(DISTINCT account_id) AS active_accounts_weekly,
       coalesce(sum(metered_amount), 0) AS loc_transformed,
       if(jobs_started = 0, 0, (2000 * jobs_completed + jobs_started) // (2 * jobs_started))
           AS rate_tenths
FROM fact_days d
LEFT JOIN fact_events e ON e.event_date = d.full_date
LEFT JOIN fact_loc m ON m.job_id = e.job_id AND m.agent_type = 'transformation'
GROUP BY d.week_id, d.year, d.week_start
