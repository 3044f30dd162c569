SELECT job_id, first(agent_id ORDER BY raw_loc_id) AS agent_id, agent_type,
       last(metered_amount ORDER BY event_timestamp, raw_loc_id) AS metered_amount,
       max(event_timestamp)::DATE AS event_date, strftime(event_date, '%Y%m%d')::INT AS date_key
FROM {{readings}}
GROUP BY job_id, agent_type
