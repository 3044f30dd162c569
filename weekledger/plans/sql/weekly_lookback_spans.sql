WITH spine AS (
    SELECT week_id, week_start AS sunday,
           unnest(['job_started', 'job_completed', 'active_account']) AS metric_type
    FROM (SELECT DISTINCT week_id, week_start FROM {{report_days}})
)
SELECT week_id, metric_type, count(DISTINCT id) FILTER (week_start = sunday) AS t1w,
       count(DISTINCT id) FILTER (week_start = sunday - 7) AS last_week,
       count(DISTINCT id) FILTER (event_date BETWEEN sunday - 28 AND sunday - 1) AS last_4_weeks,
       count(DISTINCT id) FILTER (date_diff('month', event_date, sunday + 6) = 1) AS last_month,
       count(DISTINCT id) FILTER (week_start = sunday - 364) AS last_year_week
FROM spine
LEFT JOIN (SELECT DISTINCT metric_type, id, event_date, week_start FROM {{counted_ids}})
    USING (metric_type)
GROUP BY week_id, metric_type
