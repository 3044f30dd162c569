"""Table definitions for a warehouse directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weekledger.sources import schemas
from weekledger.sources.folders import finished_subfolders, escape_glob, list_subfolders
from weekledger.sources.inputs import STORED_LOC_TABLE, has_input, read_input
from weekledger.sources.table import Table
from weekledger.warehouse.feeds import FEEDS, Feed
from weekledger.warehouse.metering import MeterReadingStore

_RESULTS = "results"


@dataclass(frozen=True)
class Warehouse:
    """A directory of tables, each created with its declared schema on first load.

    New lines arrive in `input_dir`, which also holds raw tables that predate the warehouse. These
    must not change: they are read in place and unioned with newer rows instead of being copied.
    """

    spark: SparkSession
    folder: str
    input_dir: str | None = None

    def table(self, name: str, schema: StructType, *partition_by: str) -> Table:
        """Return a handle to the named table in this warehouse."""
        return Table(self.spark, f"{self.folder}/{name}", schema, partition_by)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a result table with `df` and read it back."""
        table = self.table(f"{_RESULTS}/{name}", df.schema)
        table.replace(df)
        return table.read()

    def results(self) -> dict[str, DataFrame]:
        """Return the latest version of each published result table, keyed by name."""
        tables = {}
        for name in list_subfolders(self.spark, f"{self.folder}/{_RESULTS}"):
            path = f"{self.folder}/{_RESULTS}/{name}"
            if loads := finished_subfolders(self.spark, path):
                tables[name] = self.spark.read.parquet(
                    escape_glob(f"{path}/{max(loads)}")
                )
        return tables

    def collected_lines(self, feed: Feed) -> Table:
        """Return the table of numbered lines ingested from the feed's text files."""
        return self.table(feed.lines_table, schemas.LANDED_LINES)

    def landed_rows(self, feed: Feed) -> Table:
        """Return the table of raw rows ingested by this warehouse, including their `line_id`."""
        return self.table(
            feed.raw_table, StructType(list(feed.raw_schema)).add("line_id", "long")
        )

    def quarantine(self, feed: Feed) -> Table:
        """Return the table of rejected lines, with their original text and reject reason."""
        return self.table(f"quarantined_{feed.name}", schemas.QUARANTINED_LINES)

    def arrived_lines(self, feed: Feed) -> DataFrame:
        """Read the feed's lines from its input table, falling back to its ingested text files."""
        if has_input(self.spark, self.input_dir, feed.lines_table):
            return read_input(self.spark, self.input_dir, feed.lines_table)
        return self.collected_lines(feed).read()

    def archived_rows(self, feed: Feed) -> Table:
        """Return the table of rows archived from the feed's raw table."""
        return self.table(f"archived_{feed.name}", feed.raw_schema)

    def retained_rows(self, feed: Feed) -> Table:
        """Return the table of raw rows retained by the last archive run."""
        return self.table(f"retained_{feed.name}", feed.raw_schema)

    def raw_rows(self, feed: Feed) -> DataFrame:
        """Read the feed's raw table: its retained or historical rows, plus those landed since."""
        landed = self.landed_rows(feed).read().drop("line_id")
        retained = self.retained_rows(feed)
        if (high_water_mark := retained.progress(feed.raw_id)) is not None:
            return retained.read().unionByName(
                landed.where(F.col(feed.raw_id) > high_water_mark)
            )
        if has_input(self.spark, self.input_dir, feed.raw_table):
            return read_input(self.spark, self.input_dir, feed.raw_table).unionByName(
                landed
            )
        return landed

    def create_views(self) -> None:
        """Register snapshots of the raw, clean, calendar and result tables as temporary views."""
        views = {
            **{feed.raw_table: self.raw_rows(feed) for feed in FEEDS},
            **{
                f"quarantined_{feed.name}": self.quarantine(feed).read()
                for feed in FEEDS
            },
            **{
                f"archived_{feed.name}": self.archived_rows(feed).read()
                for feed in FEEDS
            },
            "agent_events_clean": self.clean_events.read(),
            "agent_loc": self.meters.upserted(),
            "dim_calendar": self.calendar.read(),
            **self.results(),
        }
        for name, df in views.items():
            df.createOrReplaceTempView(name)

    @property
    def clean_events(self) -> Table:
        """Deduplicated events, partitioned by day (YYYYMMDD), or month (YYYYMM00) for sparse days."""
        return self.table(
            "agent_events_clean", schemas.STORED_CLEAN_EVENTS, "folder_day"
        )

    @property
    def meters(self) -> MeterReadingStore:
        """The latest metered lines of code per job and agent type."""
        legacy_table = self.table(STORED_LOC_TABLE, schemas.AGENT_LOC)
        return MeterReadingStore(self.table("agent_loc", schemas.METERS), legacy_table)

    @property
    def calendar(self) -> Table:
        """The calendar dimension, with one row per day."""
        return self.table("dim_calendar", schemas.CALENDAR)

    @property
    def restated_facts(self) -> Table:
        """The weekly facts, along with their values before the last restatement."""
        return self.table("weekly_facts", schemas.RESTATED_FACTS)

    @property
    def load_counts(self) -> Table:
        """Daily ingestion counts, as last recorded by the load monitor."""
        return self.table("live_load_counts", schemas.LOAD_COUNTS)
