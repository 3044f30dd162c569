SELECT job_id, agent_type, old.agent_id, old.metered_amount, old.event_date,
       new.agent_id AS new_agent_id, new.metered_amount AS new_metered_amount,
       new.event_date AS new_event_date, new.event_date < old.event_date AS goes_back_in_time,
       new.metered_amount < old.metered_amount AS lowers_amount,
       new.agent_id IS DISTINCT FROM old.agent_id AS keeps_stale_agent
FROM stored_agent_loc old JOIN {{agent_loc}} new USING (job_id, agent_type)
WHERE goes_back_in_time OR lowers_amount OR keeps_stale_agent
