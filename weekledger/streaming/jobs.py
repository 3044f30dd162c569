"""Streaming job definitions. Each job stores its checkpoint in its target warehouse folder.

Tables are single-writer, so only one writer of the clean events or the meters may run per
warehouse at a time, whether it is a streaming job or the batch refresh.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekledger.sources.text_files import ingest_lines, stream_text_files
from weekledger.streaming.facts import LiveFacts
from weekledger.streaming.monitor import load_counts
from weekledger.streaming.runner import StreamJob
from weekledger.streaming.views import EventView
from weekledger.warehouse.events import load_clean_events, load_new_events
from weekledger.warehouse.feeds import EVENT_FEED, LOC_FEED
from weekledger.warehouse.landing import land_lines
from weekledger.warehouse.layout import Warehouse


def event_stream(
    raw_events: DataFrame, warehouse: Warehouse, views: Sequence[EventView] = ()
) -> StreamJob:
    """Build a job that inserts new events into the clean table and refreshes its `views`."""

    def process_batch(batch_df: DataFrame, label: str) -> None:
        load_clean_events(batch_df, warehouse.clean_events, label)
        _catch_up_views(views)

    return StreamJob(raw_events, process_batch, _checkpoint_dir(warehouse, "events"))


def landing_stream(
    event_lines: DataFrame, warehouse: Warehouse, views: Sequence[EventView] = ()
) -> StreamJob:
    """Build a job like `event_stream` that first routes lines to the raw table or quarantine."""

    def process_batch(batch_df: DataFrame, _label: str) -> None:
        _land_and_clean(batch_df, warehouse, views)

    return StreamJob(event_lines, process_batch, _checkpoint_dir(warehouse, "landing"))


def text_file_stream(
    folder: str, warehouse: Warehouse, views: Sequence[EventView] = ()
) -> StreamJob:
    """Build a job like `landing_stream` that reads new JSON Lines files directly from `folder`."""
    lines_table = warehouse.collected_lines(EVENT_FEED)
    text_stream = stream_text_files(warehouse.spark, folder)

    def process_batch(batch_df: DataFrame, _label: str) -> None:
        ingest_lines(batch_df, lines_table)
        _land_and_clean(lines_table.read(), warehouse, views)

    return StreamJob(
        text_stream, process_batch, _checkpoint_dir(warehouse, "text_files")
    )


def loc_stream(raw_loc: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Build a job that upserts each meter's latest reading, ignoring duplicate or older ones."""
    return StreamJob(
        raw_loc, warehouse.meters.update, _checkpoint_dir(warehouse, "loc")
    )


def facts_stream(
    raw_events: DataFrame,
    raw_loc: DataFrame,
    facts: LiveFacts,
    views: Sequence[EventView] = (),
) -> StreamJob:
    """Build a job that updates weekly facts from both feeds. One query ensures a single writer."""

    def process_batch(batch_df: DataFrame, label: str) -> None:
        is_event = F.col("is_event")
        events = batch_df.where(is_event).select(*raw_events.columns)
        load_clean_events(events, facts.warehouse.clean_events, label)
        facts.meters.update(batch_df.where(~is_event).select(*raw_loc.columns), label)
        facts.catch_up()
        _catch_up_views(views)

    combined_stream = raw_events.withColumn("is_event", F.lit(True)).unionByName(
        raw_loc.withColumn("is_event", F.lit(False)), allowMissingColumns=True
    )
    return StreamJob(
        combined_stream, process_batch, _checkpoint_dir(facts.warehouse, "facts")
    )


def load_monitor(
    raw_events: DataFrame, raw_loc: DataFrame, warehouse: Warehouse
) -> StreamJob:
    """Build a job that updates the daily load counts. It can run alongside any other job.

    Spark keeps one state store per shuffle partition, so use a session with few shuffle partitions.
    """

    def process_batch(all_counts: DataFrame, _label: str) -> None:
        warehouse.load_counts.replace(all_counts)

    counts = load_counts({EVENT_FEED.name: raw_events, LOC_FEED.name: raw_loc})
    return StreamJob(
        counts, process_batch, _checkpoint_dir(warehouse, "monitor"), "complete"
    )


def _land_and_clean(
    lines: DataFrame, warehouse: Warehouse, views: Sequence[EventView]
) -> None:
    land_lines(lines, EVENT_FEED, warehouse)
    load_new_events(warehouse.raw_rows(EVENT_FEED), warehouse.clean_events)
    _catch_up_views(views)


def _catch_up_views(views: Sequence[EventView]) -> None:
    for view in views:
        view.catch_up()


def _checkpoint_dir(warehouse: Warehouse, job_name: str) -> str:
    return f"{warehouse.folder}/checkpoints/{job_name}"
