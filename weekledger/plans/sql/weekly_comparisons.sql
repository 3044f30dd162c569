WITH facts AS (
    SELECT week_id, year, jobs_started AS s, jobs_completed AS c, active_accounts_weekly AS a,
           loc_transformed AS l, rate_tenths AS r
    FROM {{current_facts}}
), sums AS (
    SELECT *, lag(COLUMNS('^.$')) OVER by_week AS "before_\0",
           sum(COLUMNS('^.$')) OVER (by_week ROWS 3 PRECEDING) AS "four_\0",
           sum(COLUMNS('^.$')) OVER (by_week ROWS BETWEEN 7 PRECEDING AND 4 PRECEDING)
               AS "prior_\0",
           sum(COLUMNS('^.$')) OVER in_year AS "year_\0",
           count(*) OVER (by_week ROWS 3 PRECEDING) AS four_rows, count(*) OVER in_year AS year_rows
    FROM facts
    WINDOW by_week AS (ORDER BY week_id, year), in_year AS (PARTITION BY year ORDER BY week_id)
)
SELECT week_id, year, s AS t1w_jobs_started, c AS t1w_jobs_completed, a AS t1w_active_accounts,
       l::DOUBLE AS t1w_loc_transformed, r / 10 AS t1w_success_rate_pct,
       round(1000 * (s - before_s) / nullif(before_s, 0)) / 10 AS t1w_jobs_started_pct,
       round(1000 * (c - before_c) / nullif(before_c, 0)) / 10 AS t1w_jobs_completed_pct,
       round(1000 * (a - before_a) / nullif(before_a, 0)) / 10 AS t1w_active_accounts_pct,
       round(1000 * (l - before_l) / nullif(before_l, 0)) / 10 AS t1w_loc_pct,
       (r - before_r) / 10 AS t1w_success_delta,
       four_s::BIGINT AS t4w_jobs_started, four_c::BIGINT AS t4w_jobs_completed,
       four_l::DOUBLE AS t4w_loc_transformed,
       round(four_r / four_rows) / 10 AS t4w_success_rate_avg_pct,
       round(1000 * (four_s - prior_s) / nullif(prior_s, 0)) / 10 AS t4w_jobs_started_pct,
       round(1000 * (four_c - prior_c) / nullif(prior_c, 0)) / 10 AS t4w_jobs_completed_pct,
       round(1000 * (four_l - prior_l) / nullif(prior_l, 0)) / 10 AS t4w_loc_pct,
       year_s::BIGINT AS ytd_jobs_started, year_c::BIGINT AS ytd_jobs_completed,
       year_a::BIGINT AS ytd_active_accounts, year_l::DOUBLE AS ytd_loc_transformed,
       round(year_r / year_rows) / 10 AS ytd_success_rate_avg_pct
FROM sums
