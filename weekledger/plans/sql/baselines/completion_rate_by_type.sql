-- Each job's score if only the past rate of its agent type were known.
SELECT job_id,
       avg(done::INT) FILTER (started_at < '2025-06-24') OVER (PARTITION BY agent_type)
FROM (SELECT *, (completed_at <= started_at + INTERVAL 168 HOUR) IS TRUE AS done
      FROM {{job_spans}})
