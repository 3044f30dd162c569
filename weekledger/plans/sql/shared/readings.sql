-- The readings that have an amount, with standard agent types.
SELECT raw_loc_id, job_id, agent_id, metered_amount, event_timestamp, ingested_at,
       agent_type AS spelling, if(type = 'transfomration', 'transformation', type) AS agent_type
FROM (SELECT *, lower(trim(agent_type, ' ')) AS type FROM raw_agent_loc)
WHERE metered_amount IS NOT NULL
