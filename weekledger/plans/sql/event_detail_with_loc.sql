SELECT raw_event_id, account_id, job_id, e.date_key, week_id, year,
       m.agent_type AS loc_agent_type, metered_amount
FROM {{agent_events_clean}} e
LEFT JOIN {{agent_loc}} m USING (job_id)
LEFT JOIN {{days}} ON full_date = e.event_date
