WITH old_events AS (FROM raw_agent_events WHERE ingested_at < DATE '2026-01-04'),
     old_readings AS (FROM raw_agent_loc WHERE ingested_at < DATE '2026-01-04'),
     old AS (WITH raw_agent_events AS (FROM old_events), raw_agent_loc AS (FROM old_readings)
             FROM {{current_facts}} WHERE week_start + 6 < DATE '2026-01-04')
SELECT week_id, year, new.jobs_started, new.jobs_completed, new.active_accounts_weekly,
       new.loc_transformed::DOUBLE AS loc_transformed, new.rate_tenths / 10 AS success_rate_pct,
       old.jobs_started AS previous_jobs_started, old.jobs_completed AS previous_jobs_completed,
       old.active_accounts_weekly AS previous_active_accounts,
       old.loc_transformed::DOUBLE AS previous_loc_transformed,
       CASE WHEN old.week_start IS NULL THEN 'new'
            WHEN new.jobs_started <> old.jobs_started OR new.jobs_completed <> old.jobs_completed
              OR new.active_accounts_weekly <> old.active_accounts_weekly THEN 'counts_changed'
            WHEN new.loc_transformed <> old.loc_transformed THEN 'loc_changed'
            ELSE 'unchanged' END AS status
FROM {{current_facts}} new LEFT JOIN old USING (week_id, year)
