SELECT coalesce(old.job_id, new.job_id) AS job_id,
       if(old.date_key IS NULL, new.agent_id, old.agent_id) AS agent_id,
       coalesce(old.agent_type, new.agent_type) AS agent_type,
       coalesce(new.metered_amount, old.metered_amount) AS metered_amount,
       coalesce(new.event_date, old.event_date) AS event_date,
       coalesce(new.date_key, old.date_key) AS date_key,
       CASE WHEN old.date_key IS NULL THEN 'inserted'
            WHEN new.date_key IS NULL THEN 'kept' ELSE 'updated' END AS action
FROM stored_agent_loc old
FULL JOIN {{agent_loc}} new ON old.job_id = new.job_id AND old.agent_type = new.agent_type
