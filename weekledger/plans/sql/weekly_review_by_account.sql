WITH counts AS (
    SELECT account_id, week_start, count(DISTINCT job_id) FILTER (is_start) AS s,
           count(DISTINCT job_id) FILTER (is_end) AS c
    FROM {{events}} JOIN {{report_weeks}} USING (week_start)
    WHERE account_id IS NOT NULL
    GROUP BY ALL
), filled AS (
    SELECT account_id, week_start, coalesce(s, 0) AS s, coalesce(c, 0) AS c
    FROM (SELECT account_id, min(week_start) AS since FROM counts GROUP BY ALL)
    JOIN {{report_weeks}} ON week_start >= since
    LEFT JOIN counts USING (account_id, week_start)
), sums AS (
    SELECT *, lag(s) OVER by_week AS before, sum(s) OVER (by_week ROWS 3 PRECEDING) AS four,
           sum(s) OVER (by_week ROWS 7 PRECEDING) - four AS four_before,
           sum(s) OVER (PARTITION BY account_id, year(week_start) ORDER BY week_start) AS so_far
    FROM filled
    WINDOW by_week AS (PARTITION BY account_id ORDER BY week_start)
)
SELECT account_id, week_start, s AS jobs_started, c AS jobs_completed,
       round(1000 * (s - before) / nullif(before, 0)) / 10 AS t1w_pct, four::BIGINT AS t4w,
       round(1000 * (four - four_before) / nullif(four_before, 0)) / 10 AS t4w_pct,
       so_far::BIGINT AS ytd
FROM sums
