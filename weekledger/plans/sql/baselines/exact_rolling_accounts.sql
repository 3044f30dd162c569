-- The counts that approx_rolling_active_accounts estimates.
SELECT full_date, count(DISTINCT account_id) FILTER (event_date > full_date - 7),
       count(DISTINCT account_id) FILTER (event_date > full_date - 28),
       count(DISTINCT account_id) FILTER (year(event_date) = year)
FROM {{report_days}}
LEFT JOIN (SELECT DISTINCT account_id, event_date FROM {{standardised_events}})
    ON event_date BETWEEN full_date - 366 AND full_date
GROUP BY full_date ORDER BY ALL
