"""Shared plan inputs: the tables of an input folder or warehouse, and the default period."""

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from weekledger.period import ReportPeriod
from weekledger.sources import schemas
from weekledger.sources.inputs import STORED_LOC_TABLE, has_input, read_input
from weekledger.sources.scratch import create_scratch_folder
from weekledger.sources.table import empty_dataframe
from weekledger.warehouse.calendar import build_calendar
from weekledger.warehouse.events import clean_events
from weekledger.warehouse.feeds import EVENT_FEED, LOC_FEED, Feed
from weekledger.warehouse.layout import Warehouse
from weekledger.warehouse.metering import latest_readings

DEFAULT_PERIOD = ReportPeriod(as_of=date(2026, 2, 28))

# The path of an input folder, or a warehouse.
Source = str | Warehouse


class Inputs:
    """A source's tables, read from the warehouse if persisted there and derived otherwise."""

    def __init__(self, spark: SparkSession, source: Source):
        self.spark = spark
        self._kept = source if isinstance(source, Warehouse) else None
        self.input_dir = self._kept.input_dir if self._kept else str(source)

    @cached_property
    def warehouse(self) -> Warehouse:
        """The target warehouse: the one provided, or a new one in a scratch folder."""
        return self._kept or Warehouse(
            self.spark, create_scratch_folder(self.spark), self.input_dir
        )

    def lines(self, feed: Feed) -> DataFrame:
        """Read the feed's landed lines."""
        if self._kept:
            return self._kept.arrived_lines(feed)
        return read_input(self.spark, self.input_dir, feed.lines_table)

    def raw(self, feed: Feed) -> DataFrame:
        """Read the feed's full raw log, including archived rows."""
        if self._kept:
            return self._kept.raw_rows(feed).unionByName(
                self._kept.archived_rows(feed).read()
            )
        return read_input(self.spark, self.input_dir, feed.raw_table)

    @property
    def raw_events(self) -> DataFrame:
        """The raw event log."""
        return self.raw(EVENT_FEED)

    @property
    def raw_loc(self) -> DataFrame:
        """The raw meter readings."""
        return self.raw(LOC_FEED)

    @property
    def stored_loc(self) -> DataFrame:
        """The latest-reading table that the next merge targets; empty if it doesn't exist."""
        meters = self._kept and self._kept.meters
        is_adopted = meters and meters.adopted.load_count()
        if not is_adopted and has_input(self.spark, self.input_dir, STORED_LOC_TABLE):
            return read_input(self.spark, self.input_dir, STORED_LOC_TABLE)
        if meters:
            return meters.upserted().drop("action")
        return empty_dataframe(self.spark, schemas.AGENT_LOC)

    @property
    def events(self) -> DataFrame:
        """The cleaned, deduplicated events."""
        if self._kept and self._kept.clean_events.load_count():
            return self._kept.clean_events.read()
        return clean_events(self.raw_events)

    @property
    def agent_loc(self) -> DataFrame:
        """The latest reading per job and agent type, treating null as its own key value."""
        if self._kept and self._kept.meters.table.load_count():
            return self._kept.meters.read()
        return latest_readings(self.raw_loc)

    @property
    def reviewed_loc(self) -> DataFrame:
        """The LOC readings used in the review, including any imported from an existing table."""
        if self._kept and self._kept.meters.adopted.load_count():
            return self._kept.meters.billed()
        return self.agent_loc

    @property
    def calendar(self) -> DataFrame:
        """The calendar dimension, with one row per day."""
        if self._kept and self._kept.calendar.load_count():
            return self._kept.calendar.read()
        return build_calendar(self.spark)
