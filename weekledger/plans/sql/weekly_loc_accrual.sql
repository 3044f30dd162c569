SELECT event_timestamp::DATE - dayofweek(event_timestamp)::INT AS week_start, agent_type,
       count(DISTINCT job_id) AS jobs,
       coalesce(sum(step) FILTER (step > 0), 0)::DOUBLE AS lines_added,
       coalesce(sum(-step) FILTER (step < 0), 0)::DOUBLE AS lines_taken_back,
       sum(step)::DOUBLE AS net_lines
FROM (SELECT *, metered_amount::HUGEINT - coalesce(previous_amount, 0) AS step
      FROM {{loc_increments}})
GROUP BY ALL
