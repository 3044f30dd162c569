WITH counts AS (
    SELECT full_date, dayofweek(full_date)::INT AS weekday, isodow(full_date) > 5 AS is_weekend,
           count(raw_event_id) AS events, count(error) AS errors,
           count(DISTINCT job_id) FILTER (is_start) AS jobs_started,
           count(DISTINCT job_id) FILTER (is_end) AS jobs_completed,
           count(DISTINCT account_id) AS active_accounts
    FROM {{days}} LEFT JOIN {{events}} ON event_date = full_date
    GROUP BY full_date
)
SELECT new.*, old.jobs_started AS last_week_jobs_started
FROM counts new JOIN counts old ON old.full_date = new.full_date - 7
WHERE new.full_date IN (SELECT full_date FROM {{report_days}})
