WITH totals AS (
    SELECT job_id, count(*) AS events, count(error) AS errors,
           last(job_status ORDER BY event_timestamp, raw_event_id) FILTER (job_status IS NOT NULL)
               AS last_status
    FROM {{events}}
    WHERE job_id IS NOT NULL
    GROUP BY job_id
)
SELECT job_id, account_id, events, errors, started_at, completed_at, last_status,
       metered_amount AS loc_transformed
FROM totals
LEFT JOIN {{job_accounts}} USING (job_id)
LEFT JOIN {{job_spans}} USING (job_id)
LEFT JOIN {{job_lines}} USING (job_id)
