WITH seen_rows AS (
    FROM raw_agent_events
    WHERE ingested_at < event_timestamp::DATE + (8 - dayofweek(event_timestamp))::INT
), seen AS (WITH raw_agent_events AS (FROM seen_rows) FROM {{events}}),
fact_days AS {{report_days}},
-- A job's lines differ from week to week, so a job and week together stand in for the job.
fact_events AS (SELECT * REPLACE (week_start || job_id AS job_id) FROM seen),
fact_loc AS (
    SELECT week_start || job_id AS job_id, agent_type,
           last(metered_amount ORDER BY event_timestamp, raw_loc_id) AS metered_amount
    FROM (SELECT DISTINCT week_start, job_id FROM seen) JOIN {{readings}} USING (job_id)
    WHERE ingested_at < week_start + 8
    GROUP BY ALL
)
SELECT week_id, year, jobs_started, jobs_completed, active_accounts_weekly,
       loc_transformed::DOUBLE AS loc_transformed, rate_tenths / 10 AS success_rate_pct,
       week_start + 8 AS published_on
FROM {{facts}}
