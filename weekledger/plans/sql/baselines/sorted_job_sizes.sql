-- The amounts whose quantiles approx_job_size_quantiles estimates.
SELECT date_trunc('month', event_date)::DATE, agent_type, list_sort(list(metered_amount))
FROM {{agent_loc}} WHERE job_id IS NOT NULL GROUP BY ALL
