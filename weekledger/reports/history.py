"""Track how late-arriving data changes the weekly facts after publication."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekledger.functions.dates import date_of, midnight, week_start
from weekledger.functions.logic import any_of
from weekledger.functions.numbers import percent
from weekledger.period import ReportPeriod
from weekledger.reports import facts
from weekledger.sources.scratch import materialize
from weekledger.sources.table import Table
from weekledger.warehouse.events import clean_events, filter_by_date_range
from weekledger.warehouse.metering import (
    READING_ORDER,
    standardise_readings,
    filter_transformed_readings,
)

# A week is published on the Monday after it ends, eight days after its Sunday start.
_PUBLICATION_LAG_DAYS = 8

_PREVIOUS_COLUMN_NAMES = {
    "jobs_started": "previous_jobs_started",
    "jobs_completed": "previous_jobs_completed",
    "active_accounts_weekly": "previous_active_accounts",
    "loc_transformed": "previous_loc_transformed",
}


def loaded_before(raw_df: DataFrame, cutoff_date: Column | date) -> DataFrame:
    """Return rows ingested before 00:00 on `cutoff_date`, excluding null `ingested_at` values."""
    return raw_df.where(F.col("ingested_at") < midnight(cutoff_date))


def restate_facts(current_facts: DataFrame, table: Table) -> None:
    """Upsert recomputed weekly facts into `table` and record what changed.

    Each week gets its previous values and a `status`: new, counts_changed, loc_changed or
    unchanged. Stored weeks missing from `current_facts` are preserved. If no week is new or
    changed, the write is skipped, so the table still shows the last actual restatement.
    """
    stored_facts = table.read()
    previous_facts = stored_facts.select(
        *facts.WEEK_KEYS,
        *[
            F.col(name).alias(previous_name)
            for name, previous_name in _PREVIOUS_COLUMN_NAMES.items()
        ],
    )
    *counts_changed, loc_changed = [
        F.col(name) != F.col(previous_name)
        for name, previous_name in _PREVIOUS_COLUMN_NAMES.items()
    ]
    status = (
        F.when(F.col("previous_jobs_started").isNull(), "new")
        .when(any_of(counts_changed), "counts_changed")
        .when(loc_changed, "loc_changed")
        .otherwise("unchanged")
    )
    restated_facts = materialize(
        current_facts.join(previous_facts, list(facts.WEEK_KEYS), "left").withColumn(
            "status", status
        )
    )
    if not restated_facts.where(F.col("status") != "unchanged").isEmpty():
        table.replace(
            restated_facts.unionByName(
                stored_facts.join(restated_facts, list(facts.WEEK_KEYS), "left_anti")
            )
        )


def facts_as_first_published(
    raw_events: DataFrame, raw_loc: DataFrame, calendar: DataFrame, period: ReportPeriod
) -> DataFrame:
    """Rebuild each week's facts using only rows ingested before its `published_on` Monday.

    All weeks are rebuilt in one pass. Duplicates of an event share a week and therefore a cutoff,
    so a single filter before deduplication gives the correct point-in-time events for every week.
    """
    days = facts.report_days(calendar, period)
    on_time_events = loaded_before(
        raw_events, _publication_date(week_start("event_timestamp"))
    )
    events = filter_by_date_range(
        clean_events(on_time_events), period.first_day, period.last_day
    )
    members = facts.merge_members(facts.member_events(events, days))

    # Each member has at most three rows per reported week: two from events and one from readings.
    timeline = members.withColumn(
        "monday", _publication_date("week_start")
    ).unionByName(
        _latest_readings_by_publication_date(raw_loc, period), allowMissingColumns=True
    )
    latest_reading = F.max("reading").over(
        Window.partitionBy(*facts.MEMBER_KEYS).orderBy("monday")
    )
    members_with_loc = timeline.withColumn(
        "lines", latest_reading["metered_amount"]
    ).dropna(subset=["week_id"])
    published_facts = facts.total_by_week(
        facts.member_contributions(members_with_loc), days
    )
    return published_facts.withColumn("published_on", _publication_date("week_start"))


def weekly_completeness(events: DataFrame, period: ReportPeriod) -> DataFrame:
    """Measure completeness of weekly counts at publication and one, four and twelve weeks later.

    An ID is counted from the earliest ingestion time of its events that week. Weeks with no IDs
    are omitted.
    """
    weekly_events = filter_by_date_range(
        events, period.first_day, period.last_day
    ).withColumn("week_start", week_start("event_date"))

    def count_ingested_within(weeks: int) -> Column:
        cutoff = midnight(F.date_add(_publication_date("week_start"), 7 * weeks))
        return F.count_if(F.col("known_at") < cutoff)

    return (
        facts.explode_metric_ids(weekly_events, "week_start", "ingested_at")
        .groupBy("week_start", "metric_type", "id")
        .agg(F.min("ingested_at").alias("known_at"))
        .groupBy("week_start", "metric_type")
        .agg(
            count_ingested_within(0).alias("on_monday"),
            *[
                count_ingested_within(weeks).alias(f"after_{weeks}w")
                for weeks in (1, 4, 12)
            ],
            F.count("*").alias("latest"),
        )
        .withColumn("on_monday_pct", percent("on_monday", "latest"))
    )


def _publication_date(week_start_date: Column | str) -> Column:
    return F.date_add(week_start_date, _PUBLICATION_LAG_DAYS)


def _latest_readings_by_publication_date(
    raw_loc: DataFrame, period: ReportPeriod
) -> DataFrame:
    """Return the latest newly ingested reading for each job and publication date."""
    lag = timedelta(days=_PUBLICATION_LAG_DAYS)
    readings = filter_transformed_readings(
        standardise_readings(loaded_before(raw_loc, period.last_week_start + lag))
    )
    publication_date = F.greatest(
        F.next_day(date_of("ingested_at"), "Monday"), F.lit(period.first_day + lag)
    )
    return (
        readings.groupBy(
            F.col("job_id").alias("member"), publication_date.alias("monday")
        )
        .agg(F.max(F.struct(*READING_ORDER, "metered_amount")).alias("reading"))
        .withColumn("is_job", F.lit(True))
    )
