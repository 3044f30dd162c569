WITH split AS (
    SELECT *, [nullif(if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell), '')
               FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS cells
    FROM landed_loc_lines
    WHERE line_no <> 1
), checked AS (
    SELECT *, CASE
        WHEN line IS NULL OR len(cells) <> 5 THEN 'malformed'
        WHEN TRY_CAST(cells[5] AS TIMESTAMP) IS NULL OR cells[5] LIKE '0000%'
          OR NOT regexp_full_match(cells[5],
                 '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
            THEN 'bad_timestamp'
        WHEN cells[4] IS NOT NULL
         AND (NOT regexp_full_match(cells[4], '-?\d+') OR TRY_CAST(cells[4] AS BIGINT) IS NULL)
            THEN 'bad_amount'
        WHEN greatest(length(cells[1]), length(cells[2]), length(cells[3])) > 50
          OR length(source_file) > 255 THEN 'too_long'
    END AS reject_reason, if(reject_reason IS NULL, cells, NULL) AS kept
    FROM split
)
SELECT line_id, kept[1] AS job_id, kept[2] AS agent_id, kept[3] AS agent_type,
       kept[4]::BIGINT AS metered_amount, kept[5]::TIMESTAMP AS event_timestamp,
       arrived_at AS ingested_at, source_file, reject_reason
FROM checked
