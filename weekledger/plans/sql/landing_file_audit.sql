WITH fates AS (
    SELECT 'events' AS feed, source_file, ingested_at, reject_reason AS fate
    FROM {{land_raw_agent_events}}
    UNION ALL
    SELECT 'loc', source_file, ingested_at, reject_reason FROM {{land_raw_agent_loc}}
    UNION ALL
    SELECT 'loc', source_file, arrived_at, 'header' FROM landed_loc_lines WHERE line_no = 1
)
SELECT feed, source_file, count(DISTINCT ingested_at) AS deliveries,
       max(ingested_at) AS last_arrived_at, count(*) AS lines,
       count(*) FILTER (fate = 'header') AS headers, count(*) FILTER (fate IS NULL) AS accepted,
       count(*) FILTER (fate = 'malformed') AS malformed,
       count(*) FILTER (fate = 'bad_timestamp') AS bad_timestamp,
       count(*) FILTER (fate = 'bad_amount') AS bad_amount,
       count(*) FILTER (fate = 'too_long') AS too_long
FROM fates
GROUP BY ALL
