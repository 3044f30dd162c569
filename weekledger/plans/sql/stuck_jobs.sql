SELECT job_id,
       last(job_status ORDER BY event_timestamp, raw_event_id) FILTER (job_status IS NOT NULL)
           AS last_status,
       max(event_timestamp) FILTER (is_start) AS last_started_at,
       max(event_timestamp) AS last_event_at,
       (DATE '2026-02-28' - max(event_date))::INT AS silent_days
FROM {{events}}
WHERE job_id IS NOT NULL AND event_date < DATE '2026-02-28'
GROUP BY job_id
HAVING last_started_at > coalesce(max(event_timestamp) FILTER (is_end), '-infinity')
   AND last_event_at < DATE '2026-02-21'
   AND coalesce(last_status, '') NOT IN ('completed', 'failed', 'stopped')
