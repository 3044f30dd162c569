WITH logged AS (
    SELECT job_id, count(*) AS events, max(event_timestamp) AS last_event_at,
           bool_or(is_end) IS TRUE AS has_ended
    FROM {{events}} GROUP BY job_id
), metered AS (
    SELECT job_id, count(*) AS readings, max(event_timestamp) AS last_reading_at
    FROM {{readings}} GROUP BY job_id
)
SELECT job_id, CASE WHEN last_event_at IS NULL THEN 'no_events'
                    WHEN has_ended THEN 'unmetered' ELSE 'unfinished' END AS finding,
       coalesce(events, 0) AS events, coalesce(readings, 0) AS readings,
       last_event_at, last_reading_at
FROM logged FULL JOIN metered USING (job_id)
WHERE job_id IS NOT NULL AND (has_ended IS TRUE) = (last_reading_at IS NULL)
