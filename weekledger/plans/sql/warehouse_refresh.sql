WITH all_events AS (
    FROM raw_agent_events
    UNION ALL BY NAME
    SELECT (1::HUGEINT << 65) + line_id AS raw_event_id, * EXCLUDE (line_id, reject_reason)
    FROM {{land_raw_agent_events}} WHERE reject_reason IS NULL
), all_readings AS (
    FROM raw_agent_loc
    UNION ALL BY NAME
    SELECT (1::HUGEINT << 65) + line_id AS raw_loc_id, * EXCLUDE (line_id, reject_reason)
    FROM {{land_raw_agent_loc}} WHERE reject_reason IS NULL
), fact_days AS {{report_days}},
   fact_events AS (WITH raw_agent_events AS (FROM all_events) FROM {{events}}),
   fact_loc AS (WITH raw_agent_loc AS (FROM all_readings) FROM {{agent_loc_upsert}}),
   review_facts AS {{facts}}
SELECT * FROM {{review}}
