WITH totals AS (
    SELECT reading_week AS week_start, account_id, count(*) AS jobs, sum(metered_amount) AS lines
    FROM {{job_lines}} JOIN {{job_accounts}} USING (job_id)
    GROUP BY ALL
)
SELECT week_start,
       (row_number() OVER (PARTITION BY week_start ORDER BY lines DESC, account_id))::INT
           AS position,
       account_id, jobs, lines::DOUBLE AS loc_transformed,
       lines / nullif(sum(lines) OVER (PARTITION BY week_start), 0) AS share
FROM totals
QUALIFY position <= 10
