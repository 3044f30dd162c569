WITH whole_log AS (FROM raw_agent_events), first_load AS (
    WITH raw_agent_events AS (FROM whole_log WHERE ingested_at < DATE '2025-07-01')
    FROM {{agent_events_clean}}
)
SELECT *, 1 AS load_no FROM first_load
UNION ALL
SELECT *, 2 FROM {{agent_events_clean}}
ANTI JOIN first_load USING (event_timestamp, job_id, agent_id, job_event_name)
WHERE raw_event_id NOT IN (SELECT raw_event_id FROM first_load)
