WITH fields AS (
    SELECT arrived_at, line, unnest(json_keys(line)) AS field
    FROM landed_event_lines JOIN {{land_raw_agent_events}} USING (line_id)
    WHERE reject_reason IS DISTINCT FROM 'malformed'
)
SELECT field, CASE json_type(line, '/' || field)
           WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
           WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS type,
       count(*) AS occurrences, min(arrived_at) AS first_arrived_at,
       max(arrived_at) AS last_arrived_at,
       field IN ('account_id', 'job_id', 'agent_id', 'job_status', 'agent_type', 'event_timestamp',
                 'job_event_name', 'error') AS is_declared
FROM fields
GROUP BY ALL
