WITH latest AS (
    SELECT raw_loc_id FROM {{readings}}
    QUALIFY row_number() OVER (PARTITION BY job_id, agent_type
                               ORDER BY event_timestamp DESC, raw_loc_id DESC) = 1
), every_row AS (
    SELECT 'raw_agent_events' AS table_name, ingested_at, false AS is_latest FROM raw_agent_events
    UNION ALL
    SELECT 'raw_agent_loc', ingested_at, raw_loc_id IN (FROM latest) FROM raw_agent_loc
)
SELECT table_name, date_trunc('month', ingested_at)::DATE AS load_month, count(*) AS raw_rows,
       count(*) FILTER (ingested_at < '2025-01-01' AND NOT is_latest) AS archived_rows,
       count(*) FILTER (ingested_at < '2025-01-01' AND is_latest) AS held_rows,
       raw_rows - archived_rows - held_rows AS recent_rows
FROM every_row
GROUP BY 1, 2
