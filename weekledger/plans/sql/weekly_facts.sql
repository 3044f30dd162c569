SELECT week_id, year, jobs_started, jobs_completed, active_accounts_weekly,
       loc_transformed::DOUBLE AS loc_transformed, rate_tenths / 10 AS success_rate_pct
FROM {{current_facts}}
