WITH counts AS (
    SELECT date_trunc('month', full_date)::DATE AS month_start,
           count(DISTINCT job_id) FILTER (is_start) AS s,
           count(DISTINCT job_id) FILTER (is_end) AS c,
           count(DISTINCT account_id) AS a
    FROM {{days}} LEFT JOIN {{events}} ON event_date = full_date
    GROUP BY ALL
)
SELECT new.month_start, new.s AS jobs_started, new.c AS jobs_completed, new.a AS active_accounts,
       coalesce(round(1000 * new.c / nullif(new.s, 0)) / 10, 0) AS success_rate_pct,
       round(1000 * (new.s - old.s) / nullif(old.s, 0)) / 10 AS jobs_started_pct,
       round(1000 * (new.c - old.c) / nullif(old.c, 0)) / 10 AS jobs_completed_pct,
       round(1000 * (new.a - old.a) / nullif(old.a, 0)) / 10 AS active_accounts_pct
FROM counts new JOIN counts old ON old.month_start + INTERVAL 1 MONTH = new.month_start
WHERE new.month_start >= DATE '2024-01-01' AND last_day(new.month_start) < DATE '2026-02-28'
