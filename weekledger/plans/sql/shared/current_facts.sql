WITH fact_days AS {{report_days}}, fact_events AS {{events}}, fact_loc AS {{agent_loc}}
SELECT * FROM {{facts}}
