SELECT job_id, first(account_id ORDER BY event_timestamp, raw_event_id) AS account_id
FROM {{events}}
WHERE job_id IS NOT NULL AND account_id IS NOT NULL
GROUP BY job_id
