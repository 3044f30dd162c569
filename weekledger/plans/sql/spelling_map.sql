WITH cells AS (
    SELECT unnest(['job_status', 'agent_type', 'job_event_name']) AS column_name,
           unnest([raw.job_status, raw.agent_type, raw.job_event_name]) AS raw_value,
           unnest([clean.job_status, clean.agent_type, clean.name]) AS clean_value,
           raw.event_timestamp
    FROM raw_agent_events raw JOIN {{standardised_events}} clean USING (raw_event_id)
    UNION ALL
    SELECT 'agent_type', agent_type,
           regexp_replace(lower(trim(agent_type, ' ')), '^transfomration$', 'transformation'),
           event_timestamp
    FROM raw_agent_loc
)
SELECT column_name, raw_value, clean_value, count(*) AS raw_rows,
       min(event_timestamp) AS first_seen, max(event_timestamp) AS last_seen
FROM cells
WHERE raw_value IS NOT NULL
GROUP BY ALL
