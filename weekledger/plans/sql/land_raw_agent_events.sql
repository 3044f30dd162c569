WITH objects AS (
    SELECT *, CASE WHEN json_valid(line) THEN if(json_type(line) = 'OBJECT', line, NULL) END AS body
    FROM landed_event_lines
), checked AS (
    SELECT *, CASE
        WHEN body IS NULL THEN 'malformed'
        WHEN TRY_CAST(body ->> 'event_timestamp' AS TIMESTAMP) IS NULL
          OR (body ->> 'event_timestamp') LIKE '0000%'
          OR NOT regexp_full_match(body ->> 'event_timestamp',
                 '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
            THEN 'bad_timestamp'
        WHEN length(body ->> 'account_id') > 20
          OR greatest(length(body ->> 'job_id'), length(body ->> 'agent_id'),
                      length(body ->> 'job_status'), length(body ->> 'agent_type')) > 50
          OR length(body ->> 'job_event_name') > 100
          OR length(source_file) > 255 THEN 'too_long'
    END AS reject_reason, if(reject_reason IS NULL, body, NULL) AS kept
    FROM objects
)
SELECT line_id, kept ->> 'account_id' AS account_id, kept ->> 'job_id' AS job_id,
       kept ->> 'agent_id' AS agent_id, kept ->> 'job_status' AS job_status,
       kept ->> 'agent_type' AS agent_type,
       (kept ->> 'event_timestamp')::TIMESTAMP AS event_timestamp,
       kept ->> 'job_event_name' AS job_event_name, kept ->> 'error' AS error,
       arrived_at AS ingested_at, source_file, reject_reason
FROM checked
