WITH keyed AS (FROM {{standardised_events}} WHERE is_keyed)
SELECT event_timestamp, job_id, agent_id, name AS job_event_name, count(*) AS copies,
       min(kept.raw_event_id) AS kept_raw_event_id,
       count(DISTINCT copy.source_file) AS source_files,
       bool_or(copy.account_id IS DISTINCT FROM kept.account_id) AS account_differs,
       bool_or(copy.error IS DISTINCT FROM kept.error) AS error_differs,
       bool_or(copy.is_start <> kept.is_start OR copy.is_end <> kept.is_end) AS flag_differs
FROM keyed AS copy
JOIN (FROM keyed WHERE delivery_no = 1) kept USING (event_timestamp, job_id, agent_id, name)
GROUP BY ALL
HAVING count(*) > 1
