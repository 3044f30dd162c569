SELECT week_start, metric_type,
       count(DISTINCT id) FILTER (ingested_at < week_start + 8) AS on_monday,
       count(DISTINCT id) FILTER (ingested_at < week_start + 15) AS after_1w,
       count(DISTINCT id) FILTER (ingested_at < week_start + 36) AS after_4w,
       count(DISTINCT id) FILTER (ingested_at < week_start + 92) AS after_12w,
       count(DISTINCT id) AS latest, round(1000 * on_monday / latest) / 10 AS on_monday_pct
FROM {{counted_ids}} JOIN {{report_weeks}} USING (week_start)
GROUP BY week_start, metric_type
