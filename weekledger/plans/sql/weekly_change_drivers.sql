WITH changes AS (
    SELECT *, lag(jobs_started) OVER (PARTITION BY account_id ORDER BY week_start)
                  AS previous_jobs_started,
           jobs_started - previous_jobs_started AS jobs_change
    FROM {{account_week_starts}}
)
SELECT week_start, if(jobs_change > 0, 'up', 'down') AS direction,
       (row_number() OVER (PARTITION BY week_start, jobs_change > 0
                           ORDER BY abs(jobs_change) DESC, account_id))::INT AS position,
       account_id, jobs_started, previous_jobs_started, jobs_change
FROM changes JOIN {{report_weeks}} USING (week_start)
WHERE jobs_change <> 0
QUALIFY position <= 5
