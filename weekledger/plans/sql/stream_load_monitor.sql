SELECT feed, ingested_at::DATE AS ingest_date, count(*) AS raw_rows,
       count(*) - count(job_id) AS without_job,
       count(*) FILTER (ingested_at < event_timestamp) AS from_future,
       count(*) FILTER (ingested_at
                        >= event_timestamp::DATE + (7 - dayofweek(event_timestamp))::INT)
           AS after_week_close,
       max(ingested_at) AS last_ingested_at
FROM (SELECT 'events' AS feed, * FROM raw_agent_events
      UNION ALL BY NAME
      SELECT 'loc' AS feed, * FROM raw_agent_loc)
GROUP BY ALL
