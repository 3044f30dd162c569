WITH marked AS (
    SELECT *,
           event_timestamp = max(event_timestamp) OVER (PARTITION BY job_id, agent_type)
               AS is_latest,
           event_timestamp = max(event_timestamp) OVER (PARTITION BY job_id, spelling)
               AS is_candidate
    FROM {{readings}}
    WHERE job_id IS NOT NULL AND agent_type IS NOT NULL
)
SELECT job_id, agent_type, count(DISTINCT spelling) AS spellings,
       count(DISTINCT metered_amount) FILTER (is_latest) AS tied_amounts,
       last(metered_amount ORDER BY event_timestamp, raw_loc_id) AS chosen_amount,
       min(metered_amount) FILTER (is_candidate) AS lowest_candidate,
       max(metered_amount) FILTER (is_candidate) AS highest_candidate
FROM marked
GROUP BY job_id, agent_type
HAVING spellings > 1 OR tied_amounts > 1
