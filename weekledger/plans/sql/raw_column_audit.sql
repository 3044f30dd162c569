WITH cells AS (
    SELECT 'raw_agent_events' AS table_name, column_name, value
    FROM raw_agent_events UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        account_id, job_id, agent_id, job_status, agent_type, job_event_name, error, source_file))
    UNION ALL
    SELECT 'raw_agent_loc', column_name, value
    FROM raw_agent_loc UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        job_id, agent_id, agent_type, source_file))
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(value) AS nulls,
       count(*) FILTER (trim(value, ' ') = '') AS blanks, count(DISTINCT value) AS distinct_values,
       max(length(value))::INT AS max_length,
       count(*) FILTER (length(value) > CASE column_name
           WHEN 'account_id' THEN 20 WHEN 'job_event_name' THEN 100 WHEN 'source_file' THEN 255
           WHEN 'error' THEN NULL ELSE 50 END) AS too_long,
       CASE WHEN column_name = 'account_id'
                THEN count(*) FILTER (NOT regexp_full_match(value, '[0-9]{12}'))
            WHEN column_name IN ('job_id', 'agent_id')
                THEN count(*) FILTER (regexp_replace(value, '[0-9a-fA-F]', '0', 'g')
                                      <> '00000000-0000-0000-0000-000000000000')
       END AS bad_format
FROM cells
GROUP BY table_name, column_name
