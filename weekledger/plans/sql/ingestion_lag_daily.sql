WITH arrivals AS (
    SELECT 'events' AS feed, event_timestamp, ingested_at FROM raw_agent_events
    UNION ALL
    SELECT 'loc', event_timestamp, ingested_at FROM raw_agent_loc
), days AS (
    SELECT feed, ingested_at::DATE AS ingest_date, count(*) AS raw_rows,
           list_sort(list(floor((epoch_us(ingested_at) - epoch_us(event_timestamp))::DECIMAL(20)
                                * 0.000001)::BIGINT)) AS lags,
           count(*) FILTER (ingested_at < event_timestamp) AS from_future,
           count(*) FILTER (ingested_at >= event_timestamp::DATE
                                           + (7 - dayofweek(event_timestamp))::INT)
               AS after_week_close
    FROM arrivals
    WHERE ingested_at IS NOT NULL
    GROUP BY ALL
)
SELECT feed, ingest_date, raw_rows, lags[ceil(0.5 * raw_rows)::INT] AS p50_seconds,
       lags[ceil(0.95 * raw_rows)::INT] AS p95_seconds, lags[-1] AS max_seconds, from_future,
       after_week_close
FROM days
