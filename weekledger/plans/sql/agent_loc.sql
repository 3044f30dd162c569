SELECT job_id, agent_id, agent_type, metered_amount, event_timestamp::DATE AS event_date,
       strftime(event_timestamp, '%Y%m%d')::INT AS date_key
FROM {{readings}}
QUALIFY row_number() OVER (PARTITION BY job_id, agent_type
                           ORDER BY event_timestamp DESC, raw_loc_id DESC) = 1
