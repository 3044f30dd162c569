WITH fact_days AS (SELECT * REPLACE (year(week_start)::INT AS year) FROM {{report_days}}),
     fact_events AS {{events}}, fact_loc AS {{agent_loc}}, review_facts AS {{facts}}
SELECT * FROM {{review}}
