WITH kept AS (
    FROM {{readings}}
    WHERE job_id IS NOT NULL
    QUALIFY raw_loc_id = max(raw_loc_id) OVER (PARTITION BY job_id, agent_type, event_timestamp)
)
SELECT raw_loc_id, job_id, agent_type, event_timestamp, metered_amount,
       lag(metered_amount) OVER (PARTITION BY job_id, agent_type ORDER BY event_timestamp)
           AS previous_amount,
       (metered_amount::HUGEINT - coalesce(previous_amount, 0))::DOUBLE AS added_lines,
       (metered_amount < previous_amount) IS TRUE AS went_down
FROM kept
