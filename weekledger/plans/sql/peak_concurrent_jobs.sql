WITH lives AS (
    SELECT min(event_timestamp) AS birth, max(event_timestamp) AS death
    FROM raw_agent_events
    WHERE job_id IS NOT NULL AND year(event_timestamp) BETWEEN 2020 AND 2035
    GROUP BY job_id
), levels AS (
    SELECT instant, count(birth) AS alive
    FROM (SELECT birth AS instant FROM lives UNION SELECT full_date FROM {{report_days}})
    LEFT JOIN lives ON instant BETWEEN birth AND death
    GROUP BY instant
)
SELECT full_date,
       (SELECT count(*) FROM lives WHERE full_date BETWEEN birth::DATE AND death::DATE)
           AS jobs_alive,
       max(alive) AS peak_jobs, first(instant ORDER BY alive DESC, instant) AS peak_at
FROM {{report_days}} JOIN levels ON instant::DATE = full_date
GROUP BY full_date
