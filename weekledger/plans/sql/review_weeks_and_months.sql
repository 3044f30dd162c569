WITH periods AS (
    SELECT 'week' AS grain, day::DATE AS period_start, day::DATE - 364 AS year_before
    FROM range(DATE '2026-01-11', DATE '2026-02-22', INTERVAL 7 DAY) AS weeks(day)
    UNION ALL
    SELECT 'month', day::DATE, (day - INTERVAL 1 YEAR)::DATE
    FROM range(DATE '2025-02-01', DATE '2026-02-01', INTERVAL 1 MONTH) AS months(day)
), spine AS (
    SELECT *, unnest(['job_started', 'job_completed', 'active_account']) AS metric_type FROM periods
), ids AS (
    SELECT metric_type, id, unnest(['week', 'month']) AS grain,
           unnest([week_start, date_trunc('month', event_date)::DATE]) AS seen_in
    FROM {{counted_ids}}
)
SELECT grain, period_start, metric_type,
       count(DISTINCT id) FILTER (seen_in = period_start) AS value,
       count(DISTINCT id) FILTER (seen_in = year_before) AS last_year_value,
       round(1000 * (value - last_year_value) / nullif(last_year_value, 0)) / 10 AS yoy_pct
FROM spine LEFT JOIN ids USING (grain, metric_type)
GROUP BY grain, period_start, metric_type
