-- The review of the relation review_facts of the outer statement.
WITH series AS (
    SELECT week_id, year, week_start,
           unnest(['job_started', 'job_completed', 'active_account', 'loc']) AS metric_type,
           unnest([jobs_started, jobs_completed, active_accounts_weekly, loc_transformed]) AS value
    FROM review_facts
), sums AS (
    SELECT *, if(metric_type = 'loc', 1000, 1) AS unit, lag(value) OVER by_week AS before,
           if(metric_type = 'active_account', NULL, sum(value) OVER (by_week ROWS 3 PRECEDING))
               AS four,
           sum(value) OVER (by_week ROWS 7 PRECEDING) - four AS four_before,
           sum(value) OVER (PARTITION BY metric_type, year ORDER BY week_id) AS so_far
    FROM series
    WINDOW by_week AS (PARTITION BY metric_type ORDER BY week_id, year)
)
SELECT week_id, year, week_start, metric_type,
       round(10 * value / unit) / 10 AS t1w,
       round(1000 * (value - before) / nullif(before, 0)) / 10 AS t1w_pct,
       round(10 * four / unit) / 10 AS t4w,
       round(1000 * (four - four_before) / nullif(four_before, 0)) / 10 AS t4w_pct,
       round(10 * so_far / unit) / 10 AS ytd,
       NULL::DOUBLE AS ytd_pct
FROM sums
