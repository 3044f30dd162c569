WITH named AS (
    SELECT job_id, account_id, canonical_value, count(*) AS events
    FROM {{events}} JOIN {{canonical_ids}} ON column_name = 'account_id' AND raw_value = account_id
    GROUP BY ALL
)
SELECT job_id, count(*) AS accounts, booked.account_id AS booked_account,
       first(named.account_id ORDER BY events DESC, named.account_id) AS main_account,
       count(DISTINCT canonical_value) = 1 AS are_variants
FROM named JOIN {{job_accounts}} booked USING (job_id)
GROUP BY job_id, booked.account_id
HAVING accounts > 1
