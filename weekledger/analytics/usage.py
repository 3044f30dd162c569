"""Metered lines of code by account, week, job and reading."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekledger.analytics.jobs import EVENT_ORDER, get_job_accounts, filter_job_events
from weekledger.functions.dates import month_start, week_start
from weekledger.functions.numbers import to_wide_decimal
from weekledger.operators.as_of import as_of_join
from weekledger.operators.keyed import last_per_key, top_per_key
from weekledger.operators.ordered import previous, slice_in_order
from weekledger.operators.percentiles import exact_percentiles
from weekledger.operators.series import on_spine, week_spine
from weekledger.period import ReportPeriod
from weekledger.sources.scratch import materialize
from weekledger.warehouse.events import filter_by_date_range
from weekledger.warehouse.metering import (
    METER_KEY,
    standardise_readings,
    filter_transformed_readings,
)


def find_top_accounts(
    events: DataFrame, agent_loc: DataFrame, count: int = 10
) -> DataFrame:
    """Return each week's top `count` accounts by transformed lines, with their share of the total.

    A job counts once, in the week of its latest reading. Only the weekly totals are broadcast.
    """
    usage = materialize(
        filter_transformed_readings(agent_loc)
        .join(get_job_accounts(events).dropna(subset=["account_id"]), "job_id")
        .groupBy(week_start("event_date").alias("week_start"), "account_id")
        .agg(
            F.count("*").alias("jobs"),
            F.sum(to_wide_decimal("metered_amount")).alias("loc_transformed"),
        )
    )
    lines = F.col("loc_transformed")
    weekly_totals = usage.groupBy("week_start").agg(
        F.sum(lines).cast("double").alias("all_lines")
    )
    share = F.try_divide(lines.cast("double"), "all_lines").alias("share")
    return (
        top_per_key(usage, ["week_start"], [lines.desc(), "account_id"], count)
        .join(F.broadcast(weekly_totals), "week_start")
        .select("week_start", "position", "account_id", "jobs", lines, share)
    )


def build_monthly_statement(events: DataFrame, agent_loc: DataFrame) -> DataFrame:
    """Sum metered lines by account, month and agent type, counting each job's latest reading once.

    Jobs with an unknown account are grouped under a null `account_id`.
    """
    year_window = Window.partitionBy("account_id", "agent_type", F.year("month_start"))
    return (
        agent_loc.dropna(subset=["job_id"])
        .join(get_job_accounts(events), "job_id", "left")
        .groupBy(
            "account_id", month_start("event_date").alias("month_start"), "agent_type"
        )
        .agg(
            F.count("*").alias("jobs"),
            F.sum(to_wide_decimal("metered_amount")).alias("metered_lines"),
        )
        .withColumn(
            "ytd_metered_lines",
            F.sum("metered_lines").over(year_window.orderBy("month_start")),
        )
    )


def _aggregate_metered_job_weeks(
    events: DataFrame, agent_loc: DataFrame, period: ReportPeriod
) -> DataFrame:
    """Return the event `count` and transformed `metered_amount` per week and metered job."""
    return (
        filter_by_date_range(
            filter_job_events(events), period.first_day, period.last_day
        )
        .groupBy(week_start("event_date").alias("week_start"), "job_id")
        .count()
        .join(
            filter_transformed_readings(agent_loc).select("job_id", "metered_amount"),
            "job_id",
        )
    )


def compute_weekly_attribution(
    events: DataFrame, agent_loc: DataFrame, period: ReportPeriod
) -> DataFrame:
    """Sum each week's transformed lines three ways: per event, per job and by reading date."""
    readings = filter_transformed_readings(agent_loc)
    lines = to_wide_decimal("metered_amount")
    week = week_start("event_date").alias("week_start")
    by_activity = (
        _aggregate_metered_job_weeks(events, agent_loc, period)
        .groupBy("week_start")
        .agg(
            F.count("*").alias("metered_jobs"),
            F.sum(lines * F.col("count")).alias("loc_per_event"),
            F.sum(lines).alias("loc_per_job"),
        )
    )
    by_reading = readings.groupBy(week).agg(F.sum(lines).alias("loc_by_reading"))
    weeks = week_spine(events.sparkSession, period.first_day, period.last_day)
    return on_spine(
        on_spine(weeks, by_activity, ["week_start"]), by_reading, ["week_start"]
    )


def find_weekly_top_job(
    events: DataFrame, agent_loc: DataFrame, period: ReportPeriod
) -> DataFrame:
    """Return each week's top contributor to the review's line count, and the other jobs' total.

    The review counts a job's lines once per event, so one high-volume job or outlier reading can
    dominate the total. Ties are broken by `job_id` in code point order. Weeks without metered
    jobs are omitted.
    """
    lines = F.col("lines")
    top_job = F.min_by(
        F.struct("job_id", "count", "metered_amount"), F.struct(-lines, "job_id")
    )
    return (
        _aggregate_metered_job_weeks(events, agent_loc, period)
        .withColumn("lines", to_wide_decimal("metered_amount") * F.col("count"))
        .groupBy("week_start")
        .agg(
            F.sum(lines).alias("loc_transformed"),
            top_job["job_id"].alias("top_job_id"),
            top_job["count"].alias("top_job_events"),
            top_job["metered_amount"].alias("top_job_reading"),
            (F.sum(lines) - F.max(lines)).alias("loc_of_other_jobs"),
        )
    )


def compute_reading_deltas(raw_loc: DataFrame) -> DataFrame:
    """Compute each reading's delta from its meter's previous reading, and flag decreases.

    Readings are deduplicated by meter and timestamp, keeping the one loaded last.
    """
    amount = F.col("metered_amount")
    readings = (
        standardise_readings(raw_loc)
        .where(F.col("job_id").isNotNull())
        .select("raw_loc_id", *METER_KEY, "event_timestamp", amount)
    )
    deduplicated = last_per_key(
        readings, ["event_timestamp", *METER_KEY], ["raw_loc_id"]
    )
    ordered_readings = slice_in_order(deduplicated, METER_KEY, ["event_timestamp"])
    return ordered_readings.scan(previous_amount=previous(amount)).rows.withColumns(
        {
            "added_lines": to_wide_decimal(amount)
            - F.coalesce("previous_amount", F.lit(0)),
            "went_down": F.coalesce(amount < F.col("previous_amount"), F.lit(False)),
        }
    )


def compute_weekly_accrual(raw_loc: DataFrame) -> DataFrame:
    """Sum reading deltas by agent type and the week in which each increase or correction occurred.

    Unlike the review's metric, these are additive: the total over all weeks equals the sum of the
    latest readings.
    """
    delta = F.col("added_lines")
    return (
        compute_reading_deltas(raw_loc)
        .groupBy(week_start("event_timestamp").alias("week_start"), "agent_type")
        .agg(
            F.count_distinct("job_id").alias("jobs"),
            F.sum(F.greatest(delta, F.lit(0))).alias("lines_added"),
            F.sum(F.greatest(-delta, F.lit(0))).alias("lines_taken_back"),
            F.sum(delta).alias("net_lines"),
        )
    )


def compute_size_percentiles(agent_loc: DataFrame, *percentiles: int) -> list[int]:
    """Return exact percentiles of the positive latest readings, or 1 for each if there are none."""
    size_counts = (
        agent_loc.where(F.col("metered_amount") > 0).groupBy("metered_amount").count()
    )
    named_percentiles = {f"p{percentile}": percentile for percentile in percentiles}
    return [
        size or 1
        for size in exact_percentiles(
            size_counts, [], ["metered_amount"], named_percentiles
        ).first()
    ]


def join_readings_as_of(events: DataFrame, raw_loc: DataFrame) -> DataFrame:
    """Join each event to the latest reading for its job and agent type as of the event time."""
    readings = standardise_readings(raw_loc).select(
        *METER_KEY,
        "raw_loc_id",
        "metered_amount",
        F.col("event_timestamp").alias("metered_at"),
    )
    event_times = events.select("raw_event_id", *METER_KEY, "event_timestamp")
    return as_of_join(
        event_times, readings, METER_KEY, EVENT_ORDER, ("metered_at", "raw_loc_id")
    )
