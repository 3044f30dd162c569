-- The days of the standard calendar with their weeks.
SELECT day::DATE AS full_date, full_date - dayofweek(full_date)::INT AS week_start,
       strftime(week_start, '%Y%U')::INT AS week_id, year(full_date)::INT AS year
FROM range(DATE '2020-01-01', DATE '2036-01-01', INTERVAL 1 DAY) AS days(day)
