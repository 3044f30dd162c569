SELECT raw_event_id, account_id, job_id, agent_id, job_status, agent_type, event_timestamp,
       event_date, name AS job_event_name, error AS error_message,
       strftime(event_date, '%Y%m%d')::INT AS date_key, is_start AS is_job_start,
       is_end AS is_job_complete, nullif(error IS NOT NULL, false) AS is_error
FROM {{events}}
