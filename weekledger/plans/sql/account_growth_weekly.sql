WITH active AS {{account_weeks}}, moves AS (
    SELECT week_start, CASE WHEN now.cohort_week IS NULL THEN 'lapsed'
                            WHEN now.cohort_week = week_start THEN 'new'
                            WHEN earlier.cohort_week IS NULL THEN 'returned'
                            ELSE 'retained' END AS kind
    FROM active now
    FULL JOIN (SELECT * REPLACE (week_start + 7 AS week_start) FROM active) earlier
        USING (account_id, week_start)
)
SELECT week_start, count(*) FILTER (kind <> 'lapsed') AS active_accounts,
       count(*) FILTER (kind = 'new') AS new_accounts,
       count(*) FILTER (kind = 'retained') AS retained_accounts,
       count(*) FILTER (kind = 'returned') AS returned_accounts,
       count(*) FILTER (kind = 'lapsed') AS lapsed_accounts
FROM {{report_weeks}} LEFT JOIN moves USING (week_start)
GROUP BY ALL
