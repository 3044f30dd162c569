WITH types AS (
    SELECT week_start, agent_type, count(*) AS jobs, count(completed_at) AS completed,
           completed / jobs AS rate, count(*) / sum(count(*)) OVER (PARTITION BY week_start) AS part
    FROM {{job_spans}}
    GROUP BY week_start, agent_type
), weeks AS (
    SELECT week_start AS sunday, sum(completed) / sum(jobs) AS rate FROM types GROUP BY ALL
), pairs AS (
    SELECT coalesce(new.week_start, old.week_start + 7) AS week_start,
           coalesce(new.agent_type, old.agent_type) AS agent_type,
           coalesce(new.jobs, 0) AS jobs, coalesce(new.completed, 0) AS completed,
           coalesce(old.jobs, 0) AS previous_jobs, coalesce(old.completed, 0) AS previous_completed,
           coalesce(new.rate, old.rate) AS r1, coalesce(old.rate, new.rate) AS r0,
           coalesce(new.part, 0) AS p1, coalesce(old.part, 0) AS p0
    FROM types new
    FULL JOIN types old ON old.week_start + 7 = new.week_start
                       AND old.agent_type IS NOT DISTINCT FROM new.agent_type
)
SELECT pairs.* EXCLUDE (r0, r1, p0, p1), 50 * (r1 - r0) * (p1 + p0) AS rate_effect,
       50 * (p1 - p0) * (r1 + r0 - this_week.rate - last_week.rate) AS mix_effect
FROM pairs
JOIN weeks this_week ON this_week.sunday = week_start
JOIN weeks last_week ON last_week.sunday = week_start - 7
