"""Plans that backfill a streaming job from an input table and return its output table."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from weekledger.functions.numbers import cast_decimals_to_double
from weekledger.period import ReportPeriod
from weekledger.plans.inputs import DEFAULT_PERIOD, Inputs, Source
from weekledger.sources import schemas
from weekledger.streaming import jobs, views
from weekledger.streaming.facts import LiveFacts
from weekledger.streaming.runner import backfill_stream
from weekledger.warehouse.feeds import EVENT_FEED
from weekledger.warehouse.layout import Warehouse


def _backfill_view(view_type: type[views.EventView], inputs: Inputs) -> DataFrame:
    view = view_type(inputs.warehouse)
    job = partial(jobs.event_stream, warehouse=inputs.warehouse, views=[view])
    backfill_stream({"raw_event_id": inputs.raw_events}, job)
    return view.read()


def stream_landed_events(spark: SparkSession, source: Source) -> DataFrame:
    """Stream landed event lines through validation and cleaning into the clean table.

    If `source` is an input folder, start from an empty warehouse and ignore the folder's raw table.
    """
    inputs = Inputs(spark, source)
    is_warehouse = isinstance(source, Warehouse)
    warehouse = source if is_warehouse else replace(inputs.warehouse, input_dir=None)
    backfill_stream(
        {"line_id": inputs.lines(EVENT_FEED)},
        partial(jobs.landing_stream, warehouse=warehouse),
    )
    return warehouse.clean_events.read().select(*schemas.CLEAN_EVENTS.names)


def stream_events_clean(spark: SparkSession, source: Source) -> DataFrame:
    """Stream raw events into the clean table, dropping duplicates however late they arrive."""
    inputs = Inputs(spark, source)
    job = partial(jobs.event_stream, warehouse=inputs.warehouse)
    backfill_stream({"raw_event_id": inputs.raw_events}, job)
    return inputs.warehouse.clean_events.read().select(*schemas.CLEAN_EVENTS.names)


def stream_loc_upsert(spark: SparkSession, source: Source) -> DataFrame:
    """Stream meter readings and upsert the latest value per job and agent type."""
    inputs = Inputs(spark, source)
    backfill_stream(
        {"raw_loc_id": inputs.raw_loc},
        partial(jobs.loc_stream, warehouse=inputs.warehouse),
    )
    return inputs.warehouse.meters.under_first_agent()


def stream_weekly_facts(
    spark: SparkSession, source: Source, *, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Stream both feeds into the weekly facts, restating past weeks as late rows arrive."""
    inputs = Inputs(spark, source)
    facts = LiveFacts(inputs.warehouse)
    tables = {"raw_event_id": inputs.raw_events, "raw_loc_id": inputs.raw_loc}
    backfill_stream(tables, partial(jobs.facts_stream, facts=facts))
    return cast_decimals_to_double(facts.read(period).drop("week_start"))


def stream_job_state(spark: SparkSession, source: Source) -> DataFrame:
    """Stream events into a live table of each job's status and progress."""
    return _backfill_view(views.JobStates, Inputs(spark, source))


def stream_completion_deadlines(spark: SparkSession, source: Source) -> DataFrame:
    """Stream events into a table of job starts, flagging those that don't complete within a day."""
    return _backfill_view(views.CompletionDeadlines, Inputs(spark, source))


def stream_error_windows(spark: SparkSession, source: Source) -> DataFrame:
    """Stream events into error and timeout counts per agent type and one-hour sliding window."""
    return _backfill_view(views.ErrorWindows, Inputs(spark, source))


def stream_late_events(spark: SparkSession, source: Source) -> DataFrame:
    """Stream events that arrive too late for their week to a side table and count them per week."""
    return _backfill_view(views.LateArrivals, Inputs(spark, source))


def stream_load_monitor(spark: SparkSession, source: Source) -> DataFrame:
    """Stream both feeds into daily counts of rows loaded, missing a job id, early and late."""
    inputs = Inputs(spark, source)
    tables = {"raw_event_id": inputs.raw_events, "raw_loc_id": inputs.raw_loc}
    backfill_stream(tables, partial(jobs.load_monitor, warehouse=inputs.warehouse))
    return inputs.warehouse.load_counts.read()
