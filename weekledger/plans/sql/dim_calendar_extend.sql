WITH ranges(load_no, first_year, last_year) AS (
    SELECT 1, 2020, 2035
    UNION ALL
    SELECT 2, least(year(min(event_timestamp)), 2020), greatest(year(max(event_timestamp)), 2035)
    FROM raw_agent_events
), days AS (
    SELECT load_no, d::DATE AS d, d::DATE - dayofweek(d)::INT AS sunday
    FROM ranges,
         range(make_date(first_year, 1, 1), make_date(last_year + 1, 1, 1), INTERVAL 1 DAY) t(d)
), links AS (
    SELECT load_no, sunday, lag(sunday, 1) OVER by_week AS back_1,
           lag(sunday, 4) OVER by_week AS back_4, lag(sunday, 52) OVER by_week AS back_52
    FROM (SELECT DISTINCT load_no, sunday FROM days)
    WINDOW by_week AS (PARTITION BY load_no ORDER BY sunday)
)
SELECT strftime(d, '%Y%m%d')::INT AS date_key, d AS full_date, year(d)::INT AS year,
       month(d)::INT AS month, day(d)::INT AS day, rpad(dayname(d), 9, ' ') AS day_name,
       dayofweek(d)::INT AS weekday, isodow(d) > 5 AS is_weekend,
       strftime(sunday, '%Y%U')::INT AS week_id, sunday AS week_start_date,
       sunday + 6 AS week_end_date,
       strftime(back_1, '%Y%U')::INT AS last_1_week_id, back_1 AS last_1_week_start_date,
       back_1 + 6 AS last_1_week_end_date,
       strftime(back_4, '%Y%U')::INT AS last_4_weeks_start_week_id,
       back_4 AS last_4_weeks_start_date, back_1 + 6 AS last_4_weeks_end_date,
       date_trunc('month', d - day(d)::INT)::DATE AS last_month_start_date,
       d - day(d)::INT AS last_month_end_date,
       strftime(back_52, '%Y%U')::INT AS last_year_week_id, back_52 AS last_year_start_date,
       back_52 + 6 AS last_year_end_date, load_no
FROM days JOIN links USING (load_no, sunday)
QUALIFY load_no = min(load_no) OVER (PARTITION BY d)
