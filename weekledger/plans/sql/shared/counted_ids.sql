-- Each event once for every metric that it counts in, with the id that is counted.
WITH events AS {{events}}
SELECT 'job_started' AS metric_type, job_id AS id, * FROM events WHERE is_start AND id IS NOT NULL
UNION ALL
SELECT 'job_completed', job_id, * FROM events WHERE is_end AND job_id IS NOT NULL
UNION ALL
SELECT 'active_account', account_id, * FROM events WHERE account_id IS NOT NULL
