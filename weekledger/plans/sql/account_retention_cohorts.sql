WITH active AS {{account_weeks}}, spine AS (
    SELECT cohort_week, count(DISTINCT account_id) AS cohort_size,
           unnest(range(cohort_week, DATE '2026-02-22', INTERVAL 7 DAY))::DATE AS week_start
    FROM active
    GROUP BY cohort_week
)
SELECT cohort_week, ((week_start - cohort_week) // 7)::INT AS weeks_since, cohort_size,
       count(account_id) AS active_accounts,
       round(1000 * active_accounts / cohort_size) / 10 AS retention_pct
FROM spine LEFT JOIN active USING (cohort_week, week_start)
GROUP BY cohort_week, week_start, cohort_size
