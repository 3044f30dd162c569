"""Weekly facts maintained incrementally from the clean events and meters.

A batch affects the facts only through the jobs and accounts it has new data for. Their previous
contributions are retracted and their updated ones added. Members are partitioned by week, so a
batch reads only the weeks of its events and the weeks in which its metered jobs were active.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekledger.functions.numbers import isin_integers
from weekledger.operators.salting import lookup_join
from weekledger.period import ReportPeriod
from weekledger.reports import facts
from weekledger.sources import schemas
from weekledger.sources.merged import COMPACT_AFTER
from weekledger.sources.scratch import materialize
from weekledger.sources.table import progress_label
from weekledger.streaming.views import EventView
from weekledger.warehouse.calendar import build_calendar
from weekledger.warehouse.layout import Warehouse
from weekledger.warehouse.metering import (
    sum_billed_lines,
    filter_transformed_readings,
    union_with_adopted,
)

# Starts at week 01 of year 1 so that every calendar week is included.
_UNBOUNDED_PERIOD = ReportPeriod(as_of=date.max, first_week_id=101)


class _WeeklyMembers(EventView):
    """One row per calendar week and member (a job or an account).

    Rows are partitioned by week. The few rows from a load's low-volume days share partition 0
    until the next compaction.
    """

    name = "live_week_members"
    columns = """
        week_id int, year int, week_start date, member string, is_job boolean,
        events bigint, started boolean, completed boolean, folder_week int
    """
    partition_by = ("folder_week",)

    def __init__(self, warehouse: Warehouse, days: DataFrame, compact_after: int):
        super().__init__(warehouse, compact_after)
        self._days = days

    def parts(self, df: DataFrame) -> DataFrame:
        partition_week = F.when(F.col("folder_day") % 100 == 0, 0).otherwise(
            F.col("week_id")
        )
        return facts.member_events(df, self._days, partition_week.alias("folder_week"))

    def merge(self, partials: DataFrame) -> DataFrame:
        return facts.merge_members(partials, "folder_week")

    def _merged(self) -> DataFrame:
        return self.merge(self.table.read().withColumn("folder_week", F.col("week_id")))


class _JobWeekIndex(EventView):
    """An index of the weeks in which each job has events. Hash collisions only widen the scan."""

    name = "live_job_weeks"
    columns = "member_hash bigint, week_id int"

    def __init__(self, members: _WeeklyMembers):
        super().__init__(members.warehouse, members.compact_after)
        self.source = members.table

    def parts(self, df: DataFrame) -> DataFrame:
        return _with_member_hash(df.where("is_job")).select("member_hash", "week_id")

    def merge(self, partials: DataFrame) -> DataFrame:
        return partials.distinct()


class LiveFacts:
    """Weekly facts for all calendar weeks. Week completeness is determined at read time."""

    def __init__(self, warehouse: Warehouse, compact_after: int = COMPACT_AFTER):
        self.warehouse = warehouse
        self.table = warehouse.table("live_weekly_facts", schemas.WEEKLY_FACTS)
        self.meters = warehouse.meters
        self.meters.compact_after = compact_after
        self._days = facts.report_days(
            build_calendar(warehouse.spark), _UNBOUNDED_PERIOD
        )
        self._members = _WeeklyMembers(warehouse, self._days, compact_after)
        self._job_weeks = _JobWeekIndex(self._members)
        self._sources = {
            "members": self._members.table,
            "readings": self.meters.table,
            "adopted": self.meters.adopted,
        }

    def catch_up(self) -> None:
        """Process the clean events and meter readings added since the last call."""
        self._members.catch_up()
        self._job_weeks.catch_up()
        label = progress_label(
            **{name: table.version() for name, table in self._sources.items()}
        )
        if self.table.has(label):
            return
        if self.table.load_count():
            stored_facts = self.table.read().select(
                *facts.WEEK_KEYS, *facts.SUM_COLUMNS
            )
            contributions = stored_facts.unionByName(self._corrections())
        else:
            members, *meters = (table.read() for table in self._sources.values())
            contributions = _signed_contributions(
                _explode_signs(members, 1),
                _explode_signs(union_with_adopted(*meters), 1),
            )
        self.table.replace(facts.total_by_week(contributions, self._days), label)

    def read(self, period: ReportPeriod) -> DataFrame:
        """Read the facts for the weeks in `period` as of the last committed batch."""
        in_period = F.col("week_start").between(period.first_day, period.last_day)
        return self.table.read().where(in_period)

    def _corrections(self) -> DataFrame:
        """Return deltas that retract each changed member's old contributions and add new ones."""
        processed_versions = [
            (table, self.table.progress(name)) for name, table in self._sources.items()
        ]
        old_members, *old_meters = (
            table.read(version) for table, version in processed_versions
        )
        new_members, *new_meters = (
            table.added_since(version) for table, version in processed_versions
        )
        old_meters = filter_transformed_readings(union_with_adopted(*old_meters))
        new_meters = filter_transformed_readings(union_with_adopted(*new_meters))

        metered_hashes = materialize(
            _with_member_hash(new_meters, "job_id").select("member_hash").distinct()
        )
        affected_hashes = materialize(
            _with_member_hash(new_members)
            .select("member_hash")
            .union(metered_hashes)
            .distinct()
        )
        metered_weeks = _filter_by_hashes(
            self._job_weeks.table.read(), metered_hashes
        ).select("week_id")
        affected_weeks = metered_weeks.union(new_members.select("week_id")).distinct()
        week_ids = [row.week_id for row in affected_weeks.collect()]
        in_affected_weeks = isin_integers(
            "folder_week", [0, *week_ids]
        ) & isin_integers("week_id", week_ids)

        def build_changelog(
            old_df: DataFrame, new_df: DataFrame, member_column: str
        ) -> DataFrame:
            affected_df = _filter_by_hashes(
                _with_member_hash(old_df, member_column), affected_hashes
            ).drop("member_hash")
            return _explode_signs(affected_df, -1, 1).unionByName(
                _explode_signs(new_df, 1)
            )

        return _signed_contributions(
            build_changelog(
                old_members.where(in_affected_weeks), new_members, "member"
            ),
            build_changelog(old_meters, new_meters, "job_id"),
        )


def _with_member_hash(df: DataFrame, member_column: str = "member") -> DataFrame:
    return df.withColumn("member_hash", F.xxhash64(member_column))


def _filter_by_hashes(df: DataFrame, hashes: DataFrame) -> DataFrame:
    """Semi-join on `member_hash`. Rows matched by a collision are just retracted and re-added."""
    return lookup_join(df, hashes, ["member_hash"], df.columns, "left_semi")


def _explode_signs(df: DataFrame, *signs: int) -> DataFrame:
    return df.withColumn("sign", F.explode(F.lit(list(signs))))


def _signed_contributions(members: DataFrame, meters: DataFrame) -> DataFrame:
    """Join members to meters with the same `sign` and return their signed weekly contributions."""
    billed_lines = sum_billed_lines(meters, "sign").withColumnRenamed(
        "job_id", "member"
    )
    metered_members = facts.merge_members(members, "sign").join(
        billed_lines.withColumn("is_job", F.lit(True)),
        ["sign", *facts.MEMBER_KEYS],
        "left",
    )
    return facts.member_contributions(metered_members, weight=F.col("sign"))
