-- The errors that error_cause_clusters must account for.
SELECT week_start, count(*) FROM {{events}} WHERE error IS NOT NULL GROUP BY ALL ORDER BY ALL
