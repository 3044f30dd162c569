-- Every id of the raw log with its canonical form and its number of rows.
SELECT column_name, raw_value, CASE
           WHEN column_name = 'account_id'
            AND regexp_full_match(translate(raw_value, '- ', ''), '[0-9]{1,12}')
               THEN printf('%012d', translate(raw_value, '- ', '')::BIGINT)
           WHEN column_name <> 'account_id'
            AND regexp_replace(raw_value, '[0-9a-fA-F]', '0', 'g')
                = '00000000-0000-0000-0000-000000000000' THEN lower(raw_value)
           ELSE raw_value END AS canonical_value,
       count(*) AS raw_rows
FROM raw_agent_events UNPIVOT (raw_value FOR column_name IN (account_id, job_id, agent_id))
GROUP BY ALL
