-- The weeks in which each account was active, and the first of them.
SELECT account_id, week_start, min(week_start) OVER (PARTITION BY account_id) AS cohort_week
FROM (SELECT DISTINCT account_id, week_start FROM {{events}}
      WHERE account_id IS NOT NULL AND event_date BETWEEN DATE '2020-01-01' AND DATE '2026-02-21')
