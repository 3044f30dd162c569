WITH based AS (
    SELECT *, avg(jobs_started) OVER (PARTITION BY account_id ORDER BY week_start
                                      ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS baseline
    FROM {{account_week_starts}}
)
SELECT based.*, if(jobs_started = 0, 'silent', 'spike') AS alert
FROM based JOIN {{report_weeks}} USING (week_start)
WHERE baseline >= 1 AND (jobs_started = 0 OR jobs_started >= 3 * baseline)
