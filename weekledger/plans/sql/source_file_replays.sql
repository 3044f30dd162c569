WITH traced AS (
    SELECT source_file, is_keyed, delivery_no > 1 AS is_duplicate,
           first_value(source_file) OVER (PARTITION BY event_timestamp, job_id, agent_id, name
                                          ORDER BY raw_event_id) AS origin
    FROM {{standardised_events}}
), origins AS (
    SELECT source_file, origin AS main_origin
    FROM traced
    WHERE is_duplicate AND origin <> source_file
    GROUP BY source_file, origin
    QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY count(*) DESC, origin) = 1
)
SELECT source_file, count(*) AS raw_rows, count(*) FILTER (is_keyed) AS keyed_rows,
       count(*) FILTER (is_duplicate) AS duplicate_rows,
       count(*) FILTER (is_duplicate AND origin IS DISTINCT FROM source_file) AS from_other_files,
       main_origin, keyed_rows > 0 AND keyed_rows = from_other_files AS is_replay
FROM traced LEFT JOIN origins USING (source_file)
WHERE source_file IS NOT NULL
GROUP BY source_file, main_origin
