SELECT DISTINCT week_start FROM {{report_days}}
