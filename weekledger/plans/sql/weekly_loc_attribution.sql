WITH lines AS {{job_lines}},
     per_event AS (SELECT week_start, job_id, metered_amount
                   FROM {{events}} JOIN lines USING (job_id)),
     per_job AS (SELECT DISTINCT * FROM per_event)
SELECT week_start,
       (SELECT count(*) FROM per_job j WHERE j.week_start = w.week_start) AS metered_jobs,
       (SELECT coalesce(sum(metered_amount), 0)::DOUBLE FROM per_event e
        WHERE e.week_start = w.week_start) AS loc_per_event,
       (SELECT coalesce(sum(metered_amount), 0)::DOUBLE FROM per_job j
        WHERE j.week_start = w.week_start) AS loc_per_job,
       (SELECT coalesce(sum(metered_amount), 0)::DOUBLE FROM lines
        WHERE reading_week = w.week_start) AS loc_by_reading
FROM {{report_weeks}} w
