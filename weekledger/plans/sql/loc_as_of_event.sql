SELECT raw_event_id, e.job_id, e.agent_type, e.event_timestamp, raw_loc_id, metered_amount,
       r.event_timestamp AS metered_at
FROM {{events}} e
ASOF LEFT JOIN {{loc_increments}} r
    ON r.job_id = e.job_id AND r.agent_type = e.agent_type
   AND e.event_timestamp >= r.event_timestamp
