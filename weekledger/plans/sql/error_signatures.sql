SELECT lower(trim(regexp_replace(split_part(error, chr(10), 1),
                                 '[A-Za-z0-9]*[0-9][A-Za-z0-9]*', '#', 'g'), ' ')) AS signature,
       count(*) AS events, count(DISTINCT error) AS messages, count(DISTINCT job_id) AS jobs,
       count(DISTINCT account_id) AS accounts, min(event_timestamp) AS first_seen,
       max(event_timestamp) AS last_seen, min(raw_event_id) AS example_raw_event_id
FROM {{events}}
WHERE error IS NOT NULL
GROUP BY ALL
