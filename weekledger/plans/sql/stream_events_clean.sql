SELECT * FROM {{agent_events_clean}}
