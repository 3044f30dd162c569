-- The accounts that account_churn_model scores, their idle days, and whether they churned.
SELECT account_id, min(ago) FILTER (ago > 0) AS idle, NOT bool_or(ago BETWEEN -27 AND 0)
FROM (SELECT account_id, DATE '2026-01-25' - event_date AS ago FROM {{events}})
WHERE account_id IS NOT NULL GROUP BY account_id HAVING idle <= 56
