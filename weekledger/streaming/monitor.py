"""Daily ingestion volume and data quality metrics."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekledger.functions.dates import date_of, week_end_exclusive


def load_counts(raw_by_feed: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per feed and ingestion date: total, missing a job id, future-dated and late.

    On streams this is a stateful aggregation. State is only one row per feed and day, so no
    watermark is needed and no rows are dropped.
    """
    ingested_at = F.col("ingested_at")
    event_time = F.col("event_timestamp")
    feed_dfs = [
        raw_df.select(F.lit(feed).alias("feed"), "job_id", event_time, ingested_at)
        for feed, raw_df in raw_by_feed.items()
    ]
    return (
        reduce(DataFrame.unionByName, feed_dfs)
        .groupBy("feed", date_of(ingested_at).alias("ingest_date"))
        .agg(
            F.count("*").alias("raw_rows"),
            F.count_if(F.col("job_id").isNull()).alias("without_job"),
            F.count_if(event_time > ingested_at).alias("from_future"),
            F.count_if(ingested_at >= week_end_exclusive(event_time)).alias(
                "after_week_close"
            ),
            F.max(ingested_at).alias("last_ingested_at"),
        )
    )
