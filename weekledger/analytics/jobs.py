"""Job lifecycle metrics: starts, completions, durations, retries and concurrency."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekledger.functions.dates import (
    date_of,
    hours_interval,
    midnight,
    seconds_between,
    week_start,
)
from weekledger.functions.vocabulary import (
    COMPLETION_NAMES,
    FINAL_STATUSES,
    START_NAMES,
)
from weekledger.operators.ordered import running_sum, slice_in_order, total
from weekledger.operators.percentiles import exact_percentiles
from weekledger.operators.series import date_spine
from weekledger.period import ReportPeriod
from weekledger.warehouse import calendar
from weekledger.warehouse.metering import filter_transformed_readings

# Sort a job's events by event time, breaking ties by load order.
EVENT_ORDER = ("event_timestamp", "raw_event_id")

HOURS_PER_WEEK = 168


def filter_job_events(events: DataFrame) -> DataFrame:
    """Return events with a non-null `job_id`."""
    return events.where(F.col("job_id").isNotNull())


def filter_milestone_events(events: DataFrame) -> DataFrame:
    """Return job start and completion events."""
    # The flags imply the event name, but only the name filter can be pushed below deduplication.
    candidates = filter_job_events(events).where(
        F.col("job_event_name").isin(*START_NAMES, *COMPLETION_NAMES)
    )
    return candidates.where(F.col("is_job_start") | F.col("is_job_complete"))


def timestamp_if(flag_col: str) -> Column:
    """Return the event timestamp if `flag_col` is true, otherwise null."""
    return F.when(F.col(flag_col), F.col("event_timestamp"))


def _sort_key_if(condition: Column) -> Column:
    return F.when(condition, F.struct(*EVENT_ORDER))


def _first_account() -> Column:
    return F.min_by("account_id", _sort_key_if(F.col("account_id").isNotNull()))


def _last_status() -> Column:
    return F.max_by("job_status", _sort_key_if(F.col("job_status").isNotNull()))


def get_job_accounts(events: DataFrame) -> DataFrame:
    """Return the earliest non-null `account_id` for each job."""
    return (
        filter_job_events(events)
        .groupBy("job_id")
        .agg(_first_account().alias("account_id"))
    )


def compute_job_spans(events: DataFrame) -> DataFrame:
    """Return each started job's first start and the first completion at or after it, if any.

    `agent_type` and `account_id` are taken from that start event.
    """
    start_cols = ["agent_type", "account_id"]
    return compute_first_spans(
        filter_milestone_events(events), ["job_id"], "is_job_complete", start_cols
    )


def compute_first_spans(
    milestones: DataFrame,
    keys: Sequence[str],
    completion_col: str,
    start_cols: Sequence[str] = (),
) -> DataFrame:
    """Return `started_at` and `completed_at` for the first span of each key.

    Each row of `milestones` is a completion if `completion_col` is true and a start if it is
    false. `start_cols` are taken from the first start event.
    """
    order_cols = ["event_timestamp", completion_col, "raw_event_id"]
    is_start = ~F.col(completion_col)
    timeline = slice_in_order(
        milestones.select(*keys, *order_cols, *start_cols), keys, order_cols
    )
    is_first_start = is_start & (F.col("starts") == 1)
    return (
        timeline.scan(starts=running_sum(is_start.cast("int")))
        .rows.where(F.col("starts") > 0)
        .groupBy(*keys)
        .agg(
            F.min("event_timestamp").alias("started_at"),
            F.min(timestamp_if(completion_col)).alias("completed_at"),
            *[
                F.max(F.when(is_first_start, F.col(name))).alias(name)
                for name in start_cols
            ],
        )
    )


def completed_within(limit_hours: int) -> Column:
    """Return whether a job span completed at most `limit_hours` after its start."""
    within_limit = F.col("completed_at") <= F.col("started_at") + hours_interval(
        limit_hours
    )
    return F.coalesce(within_limit, F.lit(False))


def summarise_jobs(events: DataFrame, agent_loc: DataFrame) -> DataFrame:
    """Return each job's account, event and error counts, span, last status and transformed LOC."""
    totals = (
        filter_job_events(events)
        .groupBy("job_id")
        .agg(
            _first_account().alias("account_id"),
            F.count("*").alias("events"),
            F.count("is_error").alias("errors"),
            _last_status().alias("last_status"),
        )
    )
    spans = compute_job_spans(events).select("job_id", "started_at", "completed_at")
    transformed_loc = filter_transformed_readings(agent_loc).select(
        "job_id", "metered_amount"
    )
    return (
        totals.join(spans, "job_id", "left")
        .join(transformed_loc, "job_id", "left")
        .select(
            "job_id",
            "account_id",
            "events",
            "errors",
            "started_at",
            "completed_at",
            "last_status",
            F.col("metered_amount").alias("loc_transformed"),
        )
    )


def compute_duration_percentiles(events: DataFrame) -> DataFrame:
    """Compute exact job duration percentiles in seconds, per completion week and agent type."""
    counts = (
        compute_job_spans(events)
        .dropna(subset=["completed_at"])
        .groupBy(
            week_start("completed_at").alias("week_start"),
            "agent_type",
            seconds_between("started_at", "completed_at").alias("seconds"),
        )
        .count()
    )
    percentiles = {"p50_seconds": 50, "p90_seconds": 90, "p99_seconds": 99}
    n_jobs = F.sum("count").alias("jobs")
    return exact_percentiles(
        counts, ["week_start", "agent_type"], ["seconds"], percentiles, [n_jobs]
    )


def sessionize_attempts(events: DataFrame) -> DataFrame:
    """Split each job's events at every start and return one row per attempt with its outcome."""
    flag_cols = ["is_job_start", "is_job_complete", "is_error"]
    timeline = filter_job_events(events).select("job_id", *EVENT_ORDER, *flag_cols)
    start_flag = F.when(F.col("is_job_start"), 1).otherwise(0)
    sessionized = slice_in_order(timeline, ["job_id"], EVENT_ORDER).scan(
        attempt_no=running_sum(start_flag), attempts=total(start_flag)
    )
    outcome = (
        F.when(F.bool_or("is_job_complete"), "completed")
        .when(F.bool_or("is_error"), "errored")
        .otherwise("open")
    )
    return (
        sessionized.rows.where(F.col("attempt_no") > 0)
        .groupBy("job_id", F.col("attempt_no").cast("int").alias("attempt_no"))
        .agg(
            F.min("event_timestamp").alias("started_at"),
            F.max("event_timestamp").alias("last_event_at"),
            F.count("*").alias("events"),
            outcome.alias("outcome"),
            F.bool_or(F.col("attempt_no") < F.col("attempts")).alias("was_retried"),
        )
    )


def find_stuck_jobs(
    events: DataFrame, as_of: date, idle_hours: int = HOURS_PER_WEEK
) -> DataFrame:
    """Find started, unfinished jobs that were idle for over `idle_hours` at 00:00 on `as_of`."""
    prior_events = filter_job_events(events).where(F.col("event_date") < as_of)
    latest = prior_events.groupBy("job_id").agg(
        _last_status().alias("last_status"),
        F.max(timestamp_if("is_job_start")).alias("last_started_at"),
        F.max(timestamp_if("is_job_complete")).alias("last_completed_at"),
        F.max("event_timestamp").alias("last_event_at"),
    )
    is_completed = F.col("last_completed_at") >= F.col("last_started_at")
    has_ended = F.coalesce(
        is_completed | F.col("last_status").isin(*FINAL_STATUSES), F.lit(False)
    )
    is_idle = F.col("last_event_at") < midnight(as_of) - hours_interval(idle_hours)
    return (
        latest.where(F.col("last_started_at").isNotNull() & ~has_ended & is_idle)
        .withColumn("silent_days", F.datediff(F.lit(as_of), date_of("last_event_at")))
        .drop("last_completed_at")
    )


def compute_peak_concurrency(events: DataFrame, period: ReportPeriod) -> DataFrame:
    """Compute the number of active jobs and the peak concurrency per day.

    A job is active from its first through its last event within the calendar range. Duplicates
    don't affect the result, so `events` may be raw. Concurrency is a running sum of +1/-1 deltas.
    """
    ts, day = F.col("instant"), date_of("instant")
    day_starts = date_spine(
        events.sparkSession, "day", period.first_day, period.last_day
    ).select(midnight(F.col("day")).alias("instant"), F.lit(0).alias("change"))
    deltas = (
        _compute_concurrency_deltas(events, period)
        .unionByName(day_starts)
        .groupBy("instant")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("births"),
        )
    )
    concurrency = (
        slice_in_order(deltas, [], ["instant"])
        .scan(alive=running_sum(F.col("change")))
        .rows
    )
    newly_seen_jobs = F.when(ts == midnight(day), F.col("alive")).otherwise(
        F.col("births")
    )
    return concurrency.groupBy(day.alias("full_date")).agg(
        F.sum(newly_seen_jobs).alias("jobs_alive"),
        F.max("alive").alias("peak_jobs"),
        F.min_by(ts, F.struct(-F.col("alive"), ts)).alias("peak_at"),
    )


def _compute_concurrency_deltas(events: DataFrame, period: ReportPeriod) -> DataFrame:
    """Emit +1 when a job is first active in the period and -1 just after its last event."""
    in_calendar = date_of("event_timestamp").between(
        calendar.FIRST_DAY, calendar.LAST_DAY
    )
    period_start = midnight(period.first_day)
    active_intervals = (
        filter_job_events(events)
        .where(in_calendar)
        .groupBy("job_id")
        .agg(
            F.greatest(F.min("event_timestamp"), period_start).alias("birth"),
            (F.max("event_timestamp") + F.expr("INTERVAL 1 MICROSECOND")).alias(
                "death"
            ),
        )
        .where(F.col("death") > period_start)
    )
    deltas = F.stack(F.lit(2), "birth", F.lit(1), "death", F.lit(-1)).alias(
        "instant", "change"
    )
    return active_intervals.select(deltas).where(date_of("instant") <= period.last_day)
