"""Plans that load the warehouse tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from weekledger.period import ReportPeriod
from weekledger.plans.inputs import DEFAULT_PERIOD, Inputs, Source
from weekledger.refresh import refresh_meters, refresh_warehouse
from weekledger.reports.history import loaded_before
from weekledger.sources import schemas
from weekledger.warehouse.archive import archive_counts, archive_raw_logs
from weekledger.warehouse.calendar import extend_calendar, load_calendar
from weekledger.warehouse.events import load_clean_events
from weekledger.warehouse.feeds import EVENT_FEED, LOC_FEED, Feed
from weekledger.warehouse.landing import land_feed, read_landing_outcomes


def _land_feed(feed: Feed, inputs: Inputs) -> DataFrame:
    land_feed(feed, inputs.warehouse)
    return read_landing_outcomes(feed, inputs.warehouse)


def land_raw_agent_events(spark: SparkSession, source: Source) -> DataFrame:
    """Ingest JSON event lines into the raw or quarantine table and return each line's outcome."""
    return _land_feed(EVENT_FEED, Inputs(spark, source))


def land_raw_agent_loc(spark: SparkSession, source: Source) -> DataFrame:
    """Ingest CSV meter lines into the raw or quarantine table and return each line's outcome."""
    return _land_feed(LOC_FEED, Inputs(spark, source))


def agent_events_clean(spark: SparkSession, source: Source) -> DataFrame:
    """Load the clean event table: normalise spellings, derive dates and flags, and deduplicate."""
    inputs = Inputs(spark, source)
    table = inputs.warehouse.clean_events
    load_clean_events(inputs.raw_events, table)
    return table.read().select(*schemas.CLEAN_EVENTS.names)


def agent_events_clean_incremental(
    spark: SparkSession,
    source: Source,
    *,
    load_dates: tuple[date | None, ...] = (date(2025, 7, 1), None, None),
) -> DataFrame:
    """Load the clean table incrementally and return each event with the load that inserted it.

    Each load reads the raw rows ingested before its date, or all rows if its date is None.
    """
    inputs = Inputs(spark, source)
    raw_events = inputs.raw_events
    table = inputs.warehouse.clean_events
    for load_date in load_dates:
        load_clean_events(
            loaded_before(raw_events, load_date) if load_date else raw_events, table
        )
    return table.read_with_load_no().select(*schemas.CLEAN_EVENTS.names, "load_no")


def agent_loc(spark: SparkSession, source: Source) -> DataFrame:
    """Load the latest metered lines of code per job and agent type."""
    inputs = Inputs(spark, source)
    meters = inputs.warehouse.meters
    meters.load(inputs.raw_loc)
    return meters.read()


def agent_loc_upsert(spark: SparkSession, source: Source) -> DataFrame:
    """Upsert the latest readings into a copy of the stored table and return each row's action."""
    warehouse = Inputs(spark, source).warehouse
    refresh_meters(warehouse)
    return warehouse.meters.upserted()


def dim_calendar_extend(spark: SparkSession, source: Source) -> DataFrame:
    """Load the default calendar dimension, then extend it to cover every event date."""
    inputs = Inputs(spark, source)
    table = inputs.warehouse.calendar
    load_calendar(table)
    extend_calendar(table, inputs.raw_events)
    return table.read_with_load_no()


def warehouse_refresh(
    spark: SparkSession, source: Source, *, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Run all loads end to end, starting from the landed files, and write the weekly review."""
    inputs = Inputs(spark, source)
    return refresh_warehouse(spark, inputs.input_dir, inputs.warehouse.folder, period)


def raw_log_archive(
    spark: SparkSession, source: Source, *, cutoff: date = date(2025, 1, 1)
) -> DataFrame:
    """Archive the raw rows ingested before `cutoff` and return row counts by load month."""
    warehouse = Inputs(spark, source).warehouse
    archive_raw_logs(warehouse, cutoff)
    return archive_counts(warehouse, cutoff)
