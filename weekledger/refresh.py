"""End-to-end pipeline from landed files to the published weekly review."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from weekledger.concurrency import run_concurrently
from weekledger.period import ReportPeriod
from weekledger.reports.review import sort_review, weekly_review
from weekledger.sources.folders import require_folder
from weekledger.sources.inputs import STORED_LOC_TABLE, has_input, read_input
from weekledger.sources.scratch import scratch_scope
from weekledger.sources.table import listing_once
from weekledger.streaming.facts import LiveFacts
from weekledger.warehouse.calendar import load_calendar
from weekledger.warehouse.events import load_new_events
from weekledger.warehouse.feeds import EVENT_FEED, LOC_FEED
from weekledger.warehouse.landing import land_feed
from weekledger.warehouse.layout import Warehouse


def refresh_warehouse(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str,
    period: ReportPeriod | None = None,
) -> DataFrame:
    """Run all loads in dependency order, store the weekly review and return it.

    `input_dir` holds each feed either as a table of landed lines or as text files in a folder
    named `events` or `loc`. It may also hold existing raw tables and a `stored_agent_loc` table.
    Every load is atomic and idempotent, so an interrupted run can be resumed by repeating the
    call. Facts are updated incrementally, only for jobs and accounts with new data; if there are
    none, no events are read. The period defaults to all completed weeks as of today.
    """
    require_folder(spark, input_dir)
    warehouse = Warehouse(spark, warehouse_dir, input_dir)

    # The loads share no tables, and the fact query plans can be prepared while they run.
    tasks = (_refresh_events, _refresh_readings, _refresh_calendar, LiveFacts)
    *_, facts = run_concurrently(spark, *[partial(task, warehouse) for task in tasks])

    with scratch_scope(spark), listing_once():
        facts.catch_up()
        review = weekly_review(facts.read(period or ReportPeriod()))
        return sort_review(warehouse.publish("weekly_review", review))


def refresh_meters(warehouse: Warehouse) -> None:
    """Import the input folder's `stored_agent_loc`, if present, and load new raw readings."""
    spark = warehouse.spark
    input_dir = warehouse.input_dir
    if has_input(spark, input_dir, STORED_LOC_TABLE):
        warehouse.meters.adopt(read_input(spark, input_dir, STORED_LOC_TABLE))
    warehouse.meters.load(warehouse.raw_rows(LOC_FEED))


@listing_once()
def _refresh_events(warehouse: Warehouse) -> None:
    land_feed(EVENT_FEED, warehouse)
    load_new_events(warehouse.raw_rows(EVENT_FEED), warehouse.clean_events)


@listing_once()
def _refresh_readings(warehouse: Warehouse) -> None:
    land_feed(LOC_FEED, warehouse)
    refresh_meters(warehouse)


def _refresh_calendar(warehouse: Warehouse) -> None:
    load_calendar(warehouse.calendar)
