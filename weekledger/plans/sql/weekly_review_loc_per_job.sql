WITH once AS (
    SELECT week_id, year, sum(metered_amount) AS lines
    FROM (SELECT DISTINCT week_id, year, job_id
          FROM {{events}} JOIN {{report_days}} ON event_date = full_date)
    JOIN {{job_lines}} USING (job_id)
    GROUP BY ALL
), review_facts AS (
    SELECT * REPLACE (coalesce(lines, 0) AS loc_transformed)
    FROM {{current_facts}} LEFT JOIN once USING (week_id, year)
)
SELECT * FROM {{review}}
