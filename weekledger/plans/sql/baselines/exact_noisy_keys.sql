-- The values that approx_noisy_keys must find.
SELECT column_name, key_value, count(*), (SELECT count(*) FROM raw_agent_events) AS total
FROM raw_agent_events UNPIVOT (key_value FOR column_name IN (account_id, job_id, agent_id))
GROUP BY column_name, key_value HAVING 100 * count(*) >= total ORDER BY ALL
