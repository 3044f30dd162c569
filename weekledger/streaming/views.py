"""Materialized aggregates that a stream updates incrementally.

Rows can arrive months late and some clocks are off by decades, so no watermark could safely
finalize a result or evict its state. State is therefore kept in tables that each batch appends to.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weekledger.analytics.jobs import (
    EVENT_ORDER,
    filter_job_events,
    filter_milestone_events,
    timestamp_if,
)
from weekledger.functions.dates import (
    hours_interval,
    seconds_between,
    week_end_exclusive,
    week_start,
)
from weekledger.operators.as_of import as_of_join
from weekledger.operators.salting import salted_join
from weekledger.sources import schemas
from weekledger.sources.merged import COMPACT_AFTER, MergedTable
from weekledger.sources.table import Table, progress_label
from weekledger.warehouse.events import count_rows_per_day, read_events_for_days
from weekledger.warehouse.layout import Warehouse


class EventView(MergedTable):
    """An incrementally maintained view of the clean event table.

    It can be added after the table has data, and works regardless of which job loads the table.
    """

    name: str
    """Name of the table that stores the partial aggregates."""
    columns: str
    """Schema of that table, as a DDL string."""
    partition_by: tuple[str, ...] = ()

    def __init__(self, warehouse: Warehouse, compact_after: int = COMPACT_AFTER):
        schema = StructType.fromDDL(self.columns)
        super().__init__(
            warehouse.table(self.name, schema, *self.partition_by), compact_after
        )
        self.warehouse = warehouse
        self.source = warehouse.clean_events

    def catch_up(self) -> None:
        """Process the events added to the clean table since the last call."""
        self._follow(self.table, self.update)

    def _follow(
        self, target_table: Table, load_fn: Callable[[DataFrame, str], None]
    ) -> None:
        processed_version = target_table.progress("events") or 0
        latest_version = self.source.version()
        if latest_version > processed_version:
            load_fn(
                self.source.added_since(processed_version),
                progress_label(events=latest_version),
            )


class JobStates(EventView):
    """Each job's current status, first start, last completion, and event and error counts."""

    name = "live_job_states"
    columns = """
        job_id string,
        status struct<event_timestamp timestamp_ntz, raw_event_id bigint, job_status string>,
        first_started_at timestamp_ntz, last_completed_at timestamp_ntz,
        events bigint, errors bigint
    """

    def parts(self, df: DataFrame) -> DataFrame:
        status = F.when(
            F.col("job_status").isNotNull(), F.struct(*EVENT_ORDER, "job_status")
        )
        return filter_job_events(df).select(
            "job_id",
            status.alias("status"),
            timestamp_if("is_job_start").alias("first_started_at"),
            timestamp_if("is_job_complete").alias("last_completed_at"),
            F.lit(1).alias("events"),
            F.col("is_error").isNotNull().cast("int").alias("errors"),
        )

    def merge(self, partials: DataFrame) -> DataFrame:
        return partials.groupBy("job_id").agg(
            F.max("status").alias("status"),
            F.min("first_started_at").alias("first_started_at"),
            F.max("last_completed_at").alias("last_completed_at"),
            F.sum("events").alias("events"),
            F.sum("errors").alias("errors"),
        )

    def present(self, merged_df: DataFrame) -> DataFrame:
        return merged_df.select(
            "job_id",
            "status.job_status",
            F.col("status.event_timestamp").alias("status_at"),
            "first_started_at",
            "last_completed_at",
            "events",
            "errors",
        )


class ErrorWindows(EventView):
    """One-hour sliding windows in which an agent type had errors.

    Counts are stored in 15-minute buckets. At read time, each bucket is summed into the four
    windows that contain it.
    """

    name = "live_error_counts"
    columns = """
        quarter timestamp_ntz, agent_type string, events bigint, errors bigint, timeouts bigint
    """
    length, slide = "60 minutes", "15 minutes"

    def parts(self, df: DataFrame) -> DataFrame:
        return df.select(
            F.window("event_timestamp", self.slide)["start"].alias("quarter"),
            "agent_type",
            F.lit(1).alias("events"),
            F.col("is_error").isNotNull().cast("int").alias("errors"),
            F.when(F.col("is_timeout"), 1).otherwise(0).alias("timeouts"),
        )

    def merge(self, partials: DataFrame) -> DataFrame:
        return self._summed(partials, "quarter")

    def present(self, merged_df: DataFrame) -> DataFrame:
        window_start = F.window("quarter", self.length, self.slide)["start"]
        window_counts = self._summed(
            merged_df.withColumn("window_start", window_start), "window_start"
        )
        return window_counts.where(F.col("errors") > 0)

    @staticmethod
    def _summed(counts: DataFrame, time_column: str) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in ("events", "errors", "timeouts")]
        return counts.groupBy(time_column, "agent_type").agg(*sums)


class LateArrivals(EventView):
    """Weekly counts of on-time events and of late events, ingested after their week closed.

    The late events themselves are stored in the side table `late_events`.
    """

    name = "live_late_counts"
    columns = """
        week_start date, on_time_events bigint, late_events bigint, last_late_at timestamp_ntz
    """

    def __init__(self, warehouse: Warehouse, compact_after: int = COMPACT_AFTER):
        super().__init__(warehouse, compact_after)
        self.late_events = warehouse.table("late_events", schemas.STORED_CLEAN_EVENTS)
        after_week_close = F.col("ingested_at") >= week_end_exclusive("event_timestamp")
        self._is_late = F.coalesce(after_week_close, F.lit(False))

    def catch_up(self) -> None:
        self._follow(self.late_events, self._set_aside)
        super().catch_up()

    def _set_aside(self, df: DataFrame, label: str) -> None:
        self.late_events.append(df.where(self._is_late), label)

    def parts(self, df: DataFrame) -> DataFrame:
        return df.select(
            week_start("event_date").alias("week_start"),
            (~self._is_late).cast("int").alias("on_time_events"),
            self._is_late.cast("int").alias("late_events"),
            F.when(self._is_late, F.col("ingested_at")).alias("last_late_at"),
        )

    def merge(self, partials: DataFrame) -> DataFrame:
        return partials.groupBy("week_start").agg(
            F.sum("on_time_events").alias("on_time_events"),
            F.sum("late_events").alias("late_events"),
            F.max("last_late_at").alias("last_late_at"),
        )


class CompletionDeadlines(EventView):
    """Each start event matched to its job's first completion within a day, if any.

    A batch's starts and completions are matched against stored events for the same job on the same
    and adjacent days, so a pair is found regardless of arrival order. If a start matches several
    completions across batches, the earliest is kept.
    """

    name = "live_completion_matches"
    columns = """
        raw_event_id bigint, job_id string, started_at timestamp_ntz, completed_at timestamp_ntz
    """
    deadline_days = 1

    def parts(self, df: DataFrame) -> DataFrame:
        candidates = self._stored_near(filter_milestone_events(df))
        event_time = F.col("event_timestamp")
        starts = candidates.where("is_job_start").select(
            "raw_event_id", "job_id", event_time.alias("started_at")
        )
        completions = candidates.where("is_job_complete").select(
            F.col("raw_event_id").alias("completion_id"),
            "job_id",
            event_time.alias("completed_at"),
        )
        matches = as_of_join(
            starts,
            completions,
            ["job_id"],
            row_order=("started_at", "raw_event_id"),
            history_order=("completed_at", "completion_id"),
            forward=True,
        )
        within_deadline = F.col("completed_at") <= F.col("started_at") + hours_interval(
            24 * self.deadline_days
        )
        return matches.withColumn(
            "completed_at", F.when(within_deadline, F.col("completed_at"))
        )

    def _stored_near(self, milestones: DataFrame) -> DataFrame:
        offsets = F.sequence(F.lit(-self.deadline_days), F.lit(self.deadline_days))
        job_days = milestones.withColumn("offset", F.explode(offsets)).select(
            "job_id", F.date_add("event_date", "offset").alias("event_date")
        )
        days = count_rows_per_day(job_days, "event_date")
        stored_milestones = filter_milestone_events(
            read_events_for_days(self.warehouse.clean_events, days)
        )
        join_keys = ["job_id", "event_date"]
        return salted_join(
            stored_milestones,
            job_days.distinct(),
            join_keys,
            ["raw_event_id"],
            "left_semi",
        )

    def merge(self, partials: DataFrame) -> DataFrame:
        by_start = partials.groupBy("raw_event_id", "job_id", "started_at")
        return by_start.agg(F.min("completed_at").alias("completed_at"))

    def present(self, merged_df: DataFrame) -> DataFrame:
        return merged_df.withColumns(
            {
                "seconds": seconds_between("started_at", "completed_at"),
                "missed": F.col("completed_at").isNull(),
            }
        )
