"""Ingestion audits: rejected lines, duplicate deliveries, replayed files and ingestion lag."""

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekledger.functions import vocabulary
from weekledger.functions.dates import (
    date_of,
    hours_interval,
    midnight,
    seconds_between,
    week_end_exclusive,
)
from weekledger.functions.logic import first_true_name
from weekledger.operators.percentiles import exact_percentiles
from weekledger.operators.repeats import find_duplicate_candidates
from weekledger.operators.salting import salted_join
from weekledger.period import ReportPeriod
from weekledger.sources.scratch import materialize
from weekledger.warehouse import calendar
from weekledger.warehouse.events import EVENT_KEY, clean_events, has_event_key
from weekledger.warehouse.feeds import REJECT_REASONS, Feed, validate_lines


def audit_files(lines: DataFrame, feed: Feed) -> DataFrame:
    """Count each landed file's deliveries, and its lines by validation outcome."""
    delivery_key = ["source_file", "arrived_at"]
    headers = lines.where(feed.is_header()).select(
        *delivery_key, F.lit("headers").alias("fate")
    )
    outcome = F.coalesce("reject_reason", F.lit("accepted")).alias("fate")
    outcomes = ("headers", "accepted", *REJECT_REASONS)
    return (
        validate_lines(lines, feed)
        .select(*delivery_key, outcome)
        .unionByName(headers)
        .groupBy(F.lit(feed.name).alias("feed"), "source_file")
        .agg(
            F.count_distinct("arrived_at").alias("deliveries"),
            F.max("arrived_at").alias("last_arrived_at"),
            F.count("*").alias("lines"),
            *[F.count_if(F.col("fate") == name).alias(name) for name in outcomes],
        )
    )


def _find_duplicate_candidates(raw_events: DataFrame) -> DataFrame:
    """Return a superset of the raw rows with duplicate event keys, with event names normalised."""
    keyed_events = raw_events.where(has_event_key()).withColumns(
        {
            "job_event_name": vocabulary.fold("job_event_name"),
            "is_padded": vocabulary.is_padded("job_event_name"),
        }
    )
    return find_duplicate_candidates(keyed_events, EVENT_KEY, "raw_event_id")


def _has_multiple_values(column: str) -> Column:
    """Build an aggregate that is true if a group has multiple distinct values, including null."""
    is_partly_null = F.count(column).between(1, F.count("*") - 1)
    return is_partly_null | ~F.min(column).eqNullSafe(F.max(column))


def find_duplicate_keys(raw_events: DataFrame) -> DataFrame:
    """Find duplicate event keys and flag conflicts between the duplicates and the retained row."""
    is_start_or_completion = F.col("job_event_name").isin(
        *vocabulary.START_NAMES, *vocabulary.COMPLETION_NAMES
    )
    return (
        _find_duplicate_candidates(raw_events)
        .groupBy(*EVENT_KEY)
        .agg(
            F.count("*").alias("copies"),
            F.min("raw_event_id").alias("kept_raw_event_id"),
            F.count_distinct("source_file").alias("source_files"),
            _has_multiple_values("account_id").alias("account_differs"),
            _has_multiple_values("error").alias("error_differs"),
            (is_start_or_completion & _has_multiple_values("is_padded")).alias(
                "flag_differs"
            ),
        )
        .where(F.col("copies") > 1)
    )


def detect_file_replays(raw_events: DataFrame) -> DataFrame:
    """Count duplicates per source file, find the other file most came from, and flag replays."""
    row_counts = (
        raw_events.where(F.col("source_file").isNotNull())
        .groupBy("source_file")
        .agg(
            F.count("*").alias("raw_rows"),
            F.count_if(has_event_key()).alias("keyed_rows"),
        )
    )
    origin, count = F.col("origin"), F.col("count")
    is_from_other_file = ~origin.eqNullSafe(F.col("source_file"))
    origin_sort_key = F.when(
        is_from_other_file & origin.isNotNull(), F.struct(-count, origin)
    )
    duplicates = (
        _count_duplicates_by_origin(raw_events)
        .groupBy("source_file")
        .agg(
            F.sum(count).alias("duplicate_rows"),
            F.sum(F.when(is_from_other_file, count)).alias("from_other_files"),
            F.min_by(origin, origin_sort_key).alias("main_origin"),
        )
    )
    keyed_rows = F.col("keyed_rows")
    return (
        row_counts.join(duplicates, "source_file", "left")
        .fillna(0, ["duplicate_rows", "from_other_files"])
        .withColumn(
            "is_replay", (keyed_rows > 0) & (keyed_rows == F.col("from_other_files"))
        )
    )


def _count_duplicates_by_origin(raw_events: DataFrame) -> DataFrame:
    """Count each file's duplicates by `origin`, the file that first delivered the event."""
    candidates = _find_duplicate_candidates(raw_events)
    deliveries = materialize(
        candidates.select(*EVENT_KEY, "raw_event_id", "source_file")
    )
    originals = deliveries.groupBy(*EVENT_KEY).agg(
        F.min("raw_event_id").alias("original_id"),
        F.min_by("source_file", "raw_event_id").alias("origin"),
    )
    return (
        salted_join(deliveries, originals, EVENT_KEY, ["raw_event_id"])
        .where(F.col("raw_event_id") != F.col("original_id"))
        .groupBy("source_file", "origin")
        .count()
    )


def reconcile_row_counts(raw_events: DataFrame, period: ReportPeriod) -> DataFrame:
    """Reconcile raw and reported row counts per ingest date, counting excluded rows by reason."""
    event_date = F.col("event_date")
    ingest_date = date_of("ingested_at").alias("ingest_date")
    outcomes = {
        "outside_calendar": ~event_date.between(calendar.FIRST_DAY, calendar.LAST_DAY),
        "before_first_week": event_date < period.first_day,
        "week_not_complete": event_date > period.last_day,
        "reported": F.lit(True),
    }
    deduplicated = clean_events(raw_events).select(
        ingest_date, first_true_name(outcomes).alias("fate")
    )
    # Each raw row appears once with a null `fate`, and again with its outcome if it is retained.
    raw_count = F.count_if(F.col("fate").isNull())
    return (
        deduplicated.unionByName(
            raw_events.select(ingest_date), allowMissingColumns=True
        )
        .groupBy("ingest_date")
        .agg(
            raw_count.alias("raw_rows"),
            (raw_count - F.count("fate")).alias("duplicates"),
            *[F.count_if(F.col("fate") == name).alias(name) for name in outcomes],
        )
    )


def compute_ingestion_lag(raw_by_feed: Mapping[str, DataFrame]) -> DataFrame:
    """Compute lag percentiles and count rows arriving after week close, by feed and ingest date."""
    lag_dfs = [
        raw_df.where(F.col("ingested_at").isNotNull()).select(
            F.lit(feed).alias("feed"),
            date_of("ingested_at").alias("ingest_date"),
            seconds_between("event_timestamp", "ingested_at").alias("lag"),
            (F.col("ingested_at") >= week_end_exclusive("event_timestamp")).alias(
                "is_late"
            ),
        )
        for feed, raw_df in raw_by_feed.items()
    ]
    group_keys = ["ingest_date", "feed"]
    counts = (
        reduce(DataFrame.unionByName, lag_dfs)
        .groupBy(*group_keys, "lag")
        .agg(F.count("*").alias("count"), F.count_if("is_late").alias("late"))
    )
    percentiles = {"p50_seconds": 50, "p95_seconds": 95, "max_seconds": 100}
    aggregations = [
        F.sum("count").alias("raw_rows"),
        F.sum(F.when(F.col("lag") < 0, F.col("count")).otherwise(0)).alias(
            "from_future"
        ),
        F.sum("late").alias("after_week_close"),
    ]
    return exact_percentiles(
        counts, group_keys, ["lag"], percentiles, aggregations
    ).select(
        "feed",
        "ingest_date",
        "raw_rows",
        *percentiles,
        "from_future",
        "after_week_close",
    )


def find_feed_gaps(
    raw_df: DataFrame, feed: Feed, as_of: date, min_hours: int = 6
) -> DataFrame:
    """Find gaps of at least `min_hours` in a feed's event timestamps before 00:00 on `as_of`.

    A gap still ongoing at that cutoff is truncated there and flagged `is_open`. Rows dated from the
    cutoff on, or before the calendar starts, are ignored as clock errors. Only the first and last
    row of a clock hour can bound a gap, so rows are aggregated by hour before sorting.
    """
    if min_hours < 1:
        raise ValueError("A silence lasts at least an hour.")
    event_time = F.col("event_timestamp")
    cutoff = midnight(as_of)
    return (
        raw_df.where(
            (event_time >= midnight(calendar.FIRST_DAY)) & (event_time < cutoff)
        )
        .groupBy(date_of(event_time), F.hour(event_time))
        .agg(F.min(event_time).alias("first"), F.max(event_time).alias("silent_since"))
        .withColumn("next", F.lead("first").over(Window.orderBy("first")))
        .withColumn("silent_until", F.coalesce("next", cutoff))
        .where(
            F.col("silent_until") >= F.col("silent_since") + hours_interval(min_hours)
        )
        .select(
            F.lit(feed.name).alias("feed"),
            "silent_since",
            "silent_until",
            seconds_between("silent_since", "silent_until").alias("seconds"),
            F.isnull("next").alias("is_open"),
        )
    )
