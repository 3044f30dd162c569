SELECT week_start, count(*) AS jobs_started,
       count(*) FILTER (completion_week = week_start) AS completed_same_week,
       count(*) FILTER (completed_at <= started_at + INTERVAL 168 HOUR) AS completed_in_7_days,
       count(completed_at) AS completed_ever,
       round(1000 * completed_ever / jobs_started) / 10 AS success_rate_pct
FROM {{job_spans}}
GROUP BY week_start
