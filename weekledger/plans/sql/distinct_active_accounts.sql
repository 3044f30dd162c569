SELECT week_start, count(DISTINCT account_id) FILTER (event_date >= week_start) AS t1w_accounts,
       count(DISTINCT account_id) FILTER (event_date >= week_start - 21) AS t4w_accounts,
       count(DISTINCT account_id) FILTER (year(event_date) = year(week_start + 6)) AS ytd_accounts
FROM {{report_weeks}}
LEFT JOIN (SELECT DISTINCT account_id, event_date FROM {{events}})
    ON event_date BETWEEN week_start - 366 AND week_start + 6
GROUP BY week_start
