WITH counts AS (
    UNPIVOT (
        SELECT week_start, count(DISTINCT job_id) FILTER (is_start) AS job_started,
               count(DISTINCT job_id) FILTER (is_end) AS job_completed,
               count(DISTINCT account_id) AS active_account
        FROM (SELECT DISTINCT week_start FROM {{days}}) LEFT JOIN {{events}} USING (week_start)
        GROUP BY ALL
    ) ON job_started, job_completed, active_account INTO NAME metric_type VALUE n
)
SELECT week_start, new.metric_type, new.n AS t1w, old.n AS last_year_t1w,
       round(1000 * (new.n - old.n) / nullif(old.n, 0)) / 10 AS yoy_pct,
       (sum(new.n) OVER in_year)::BIGINT AS ytd, (sum(old.n) OVER in_year)::BIGINT AS last_year_ytd,
       round(1000 * (ytd - last_year_ytd) / nullif(last_year_ytd, 0)) / 10 AS ytd_pct
FROM {{report_weeks}}
JOIN counts new USING (week_start)
JOIN (SELECT * REPLACE (week_start + 364 AS week_start) FROM counts) old
    USING (week_start, metric_type)
WINDOW in_year AS (PARTITION BY new.metric_type, year(week_start) ORDER BY week_start)
