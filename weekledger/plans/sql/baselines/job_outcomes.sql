-- The jobs that job_completion_model scores, and whether they completed in a week.
SELECT job_id, started_at, (completed_at <= started_at + INTERVAL 168 HOUR) IS TRUE
FROM {{job_spans}} WHERE started_at::DATE BETWEEN '2025-07-01' AND '2026-02-20'
