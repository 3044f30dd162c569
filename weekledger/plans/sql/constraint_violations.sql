WITH cells AS (
    SELECT 'raw_agent_events' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_agent_events)
         UNPIVOT INCLUDE NULLS (value FOR column_names IN (*))
    UNION ALL
    SELECT 'raw_agent_loc', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_agent_loc)
         UNPIVOT INCLUDE NULLS (value FOR column_names IN (*))
    UNION ALL
    SELECT 'stored_agent_loc', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM stored_agent_loc)
         UNPIVOT INCLUDE NULLS (value FOR column_names IN (*))
), widths(column_names, width) AS (
    VALUES ('account_id', 20), ('job_id', 50), ('agent_id', 50), ('job_status', 50),
           ('agent_type', 50), ('job_event_name', 100), ('source_file', 255)
)
SELECT table_name, 'width' AS rule, column_names,
       count(*) FILTER (length(value) > width) AS violations
FROM cells JOIN widths USING (column_names)
GROUP BY ALL
UNION ALL
SELECT table_name, 'not_null', column_names, count(*) - count(value)
FROM cells
WHERE column_names IN ('raw_event_id', 'raw_loc_id', 'event_timestamp', 'event_date', 'date_key')
   OR (table_name = 'stored_agent_loc' AND column_names = 'metered_amount')
GROUP BY ALL
UNION ALL
SELECT 'raw_agent_events', 'unique', 'raw_event_id',
       count(raw_event_id) - count(DISTINCT raw_event_id)
FROM raw_agent_events
UNION ALL
SELECT 'raw_agent_loc', 'unique', 'raw_loc_id', count(raw_loc_id) - count(DISTINCT raw_loc_id)
FROM raw_agent_loc
UNION ALL
SELECT 'stored_agent_loc', 'unique', 'job_id, agent_type',
       count(*) - count(DISTINCT (job_id, agent_type))
FROM stored_agent_loc
WHERE job_id IS NOT NULL AND agent_type IS NOT NULL
