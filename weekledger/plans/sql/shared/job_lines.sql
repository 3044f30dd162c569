-- Each job's transformed lines and the week of that reading.
SELECT job_id, metered_amount, event_date - dayofweek(event_date)::INT AS reading_week
FROM {{agent_loc}}
WHERE agent_type = 'transformation' AND job_id IS NOT NULL
