-- The figures by which account_usage_segments sorts accounts.
SELECT account_id, count(DISTINCT job_id), count(DISTINCT week_start),
       count(error) / count(*)
FROM {{events}} WHERE account_id IS NOT NULL GROUP BY account_id
