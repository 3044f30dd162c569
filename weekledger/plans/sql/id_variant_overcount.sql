SELECT week_start, metric_type, count(DISTINCT id) AS reported,
       count(DISTINCT canonical_value) AS merged, reported - merged AS overcount
FROM {{counted_ids}}
JOIN {{canonical_ids}} ON raw_value = id
     AND column_name = if(metric_type = 'active_account', 'account_id', 'job_id')
GROUP BY week_start, metric_type
