WITH jobs AS (
    SELECT week_start, job_id, metered_amount, count(*) AS events, sum(metered_amount) AS lines
    FROM {{events}} JOIN {{job_lines}} USING (job_id) JOIN {{report_weeks}} USING (week_start)
    GROUP BY ALL
)
SELECT week_start, (sum(lines) OVER week)::DOUBLE AS loc_transformed, job_id AS top_job_id,
       events AS top_job_events, metered_amount AS top_job_reading,
       (sum(lines) OVER week - lines)::DOUBLE AS loc_of_other_jobs
FROM jobs
WINDOW week AS (PARTITION BY week_start)
QUALIFY row_number() OVER (week ORDER BY lines DESC, job_id) = 1
