WITH fates AS (
    SELECT ingested_at::DATE AS ingest_date, CASE
        WHEN delivery_no > 1 THEN 'duplicate'
        WHEN year(event_date) NOT BETWEEN 2020 AND 2035 THEN 'outside'
        WHEN event_date < DATE '2024-01-07' THEN 'early'
        WHEN event_date > DATE '2026-02-21' THEN 'open'
        ELSE 'reported' END AS fate
    FROM {{standardised_events}}
)
SELECT ingest_date, count(*) AS raw_rows, count(*) FILTER (fate = 'duplicate') AS duplicates,
       count(*) FILTER (fate = 'outside') AS outside_calendar,
       count(*) FILTER (fate = 'early') AS before_first_week,
       count(*) FILTER (fate = 'open') AS week_not_complete,
       count(*) FILTER (fate = 'reported') AS reported
FROM fates
GROUP BY ALL
