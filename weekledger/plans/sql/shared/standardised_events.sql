-- Every raw event row with standard spellings and flags; delivery_no is 1 for the rows that stay.
WITH folded AS (
    SELECT *, lower(trim(job_event_name, ' ')) AS name, lower(trim(job_status, ' ')) AS status,
           lower(trim(agent_type, ' ')) AS type, event_timestamp::DATE AS event_date
    FROM raw_agent_events
)
SELECT raw_event_id, account_id, job_id, agent_id, event_timestamp, event_date, error,
       ingested_at, source_file, name, job_event_name AS raw_name,
       CASE WHEN status IN ('create', 'creating') THEN 'created'
            WHEN status IN ('start', 'starting') THEN 'started'
            WHEN status = 'stopping' THEN 'stopped'
            ELSE status END AS job_status,
       if(type = 'transfomration', 'transformation', type) AS agent_type,
       event_date - dayofweek(event_date)::INT AS week_start,
       list_contains(['job_started', 'job start', 'started'], lower(job_event_name)) AS is_start,
       list_contains(['job_finished', 'job complete', 'completed'], lower(job_event_name))
           AS is_end,
       job_id IS NOT NULL AND agent_id IS NOT NULL AND name IS NOT NULL AS is_keyed,
       if(is_keyed, row_number() OVER (PARTITION BY event_timestamp, job_id, agent_id, name
                                       ORDER BY raw_event_id), 1) AS delivery_no
FROM folded
