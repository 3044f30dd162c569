"""Archive old rows from the ever-growing raw logs without affecting downstream tables.

Archiving takes two writes: old rows are appended to the archive, then the remaining rows replace
the raw table. Both are labeled with the cutoff and the highest raw id, so the same rows can be
selected again. This lets an interrupted run be completed before the next one starts.
"""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekledger.functions.dates import date_of, midnight, month_start
from weekledger.operators.keyed import column_max
from weekledger.sources.table import progress_label
from weekledger.warehouse.events import load_new_events
from weekledger.warehouse.feeds import EVENT_FEED, FEEDS, LOC_FEED, Feed
from weekledger.warehouse.layout import Warehouse
from weekledger.warehouse.metering import latest_readings


def archive_raw_logs(warehouse: Warehouse, cutoff: date) -> None:
    """Load any pending raw rows, then archive those ingested before 00:00 on `cutoff`.

    Each meter's latest reading is retained so that a late-arriving older reading can't replace it.
    Rows with a null ingestion time are never archived. Raw tables in the input folder are not
    modified; afterwards the warehouse reads its own copy of the retained rows.
    """
    load_new_events(warehouse.raw_rows(EVENT_FEED), warehouse.clean_events)
    warehouse.meters.load(warehouse.raw_rows(LOC_FEED))
    for feed in FEEDS:
        archive = warehouse.archived_rows(feed)
        if (previous_max_id := archive.progress(feed.raw_id)) is not None:
            _move(
                warehouse,
                feed,
                date.fromordinal(archive.progress("cutoff")),
                previous_max_id,
            )
        max_ids = {
            previous_max_id,
            column_max(warehouse.raw_rows(feed), feed.raw_id),
        } - {None}
        if max_ids:
            _move(warehouse, feed, cutoff, max(max_ids))


def archive_counts(warehouse: Warehouse, cutoff: date) -> DataFrame:
    """Count archived, held (old but retained) and recent rows per raw table and ingestion month."""
    retained_status = F.when(_is_before_cutoff(cutoff), "held").otherwise("recent")
    month = month_start(date_of("ingested_at")).alias("load_month")
    tagged_dfs = [
        df.select(
            F.lit(feed.raw_table).alias("table_name"),
            month,
            F.lit(status).alias("place"),
        )
        for feed in FEEDS
        for df, status in (
            (warehouse.archived_rows(feed).read(), "archived"),
            (warehouse.raw_rows(feed), retained_status),
        )
    ]
    counts = [
        F.count_if(F.col("place") == status).alias(f"{status}_rows")
        for status in ("archived", "held", "recent")
    ]
    by_month = reduce(DataFrame.union, tagged_dfs).groupBy("table_name", "load_month")
    return by_month.agg(F.count("*").alias("raw_rows"), *counts)


def _is_before_cutoff(cutoff: date) -> Column:
    return F.col("ingested_at").isNotNull() & (F.col("ingested_at") < midnight(cutoff))


def _move(warehouse: Warehouse, feed: Feed, cutoff: date, max_id: int) -> None:
    raw_df = warehouse.raw_rows(feed).where(F.col(feed.raw_id) <= max_id)
    should_archive = _is_before_cutoff(cutoff)
    if feed is LOC_FEED:
        latest_ids = latest_readings(raw_df, feed.raw_id).select(
            feed.raw_id, F.lit(True).alias("held")
        )
        raw_df = raw_df.join(latest_ids, feed.raw_id, "left")
        should_archive = should_archive & F.isnull("held")
    label = progress_label(**{feed.raw_id: max_id}, cutoff=cutoff.toordinal())
    warehouse.archived_rows(feed).append(raw_df.where(should_archive), label)
    warehouse.retained_rows(feed).replace(raw_df.where(~should_archive), label)
