WITH raw_agent_events AS (
    SELECT line_id AS raw_event_id, * FROM {{land_raw_agent_events}} WHERE reject_reason IS NULL
)
SELECT * FROM {{agent_events_clean}}
