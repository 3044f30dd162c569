"""Job stage durations and time-to-completion curves."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekledger.analytics.jobs import (
    EVENT_ORDER,
    compute_first_spans,
    filter_job_events,
    compute_job_spans,
)
from weekledger.functions.dates import midnight, seconds_between, week_start
from weekledger.operators.percentiles import exact_percentiles
from weekledger.warehouse import calendar
from weekledger.warehouse.events import filter_by_date_range

# Matches stage events such as analysis_started and analysis_completed, but not job-level events.
_STAGE_EVENT_PATTERN = r"\A(?!job_)(\w+)_(started|completed)\z"

_SECONDS_PER_HOUR = 3600


def compute_stage_durations(events: DataFrame) -> DataFrame:
    """Compute job counts and duration percentiles per stage and week of first entry."""
    event_name = F.col("job_event_name")
    stage_events = filter_job_events(
        events.where(event_name.rlike(_STAGE_EVENT_PATTERN))
    ).select(
        "job_id",
        F.regexp_extract(event_name, _STAGE_EVENT_PATTERN, 1).alias("stage"),
        *EVENT_ORDER,
        event_name.endswith("completed").alias("completes"),
    )
    counts = (
        compute_first_spans(stage_events, ["job_id", "stage"], "completes")
        .groupBy(
            week_start("started_at").alias("week_start"),
            "stage",
            seconds_between("started_at", "completed_at").alias("seconds"),
        )
        .agg(F.count("*").alias("entered"), F.count("completed_at").alias("count"))
    )
    job_totals = [
        F.sum("entered").alias("jobs_entered"),
        F.sum("count").alias("jobs_finished"),
    ]
    percentiles = {"p50_seconds": 50, "p90_seconds": 90}
    return exact_percentiles(
        counts, ["week_start", "stage"], ["seconds"], percentiles, job_totals
    )


def estimate_completion_curve(events: DataFrame, as_of: date) -> DataFrame:
    """Estimate the share of jobs completed by the end of each elapsed `hour`, per agent type.

    Uses the Kaplan-Meier estimator: jobs still open on `as_of` are right-censored, so recently
    started jobs don't bias the curve downwards. Hours are zero-based, and those with no
    completions are omitted. Rows per agent type are bounded by the number of calendar hours.
    """
    prior_events = filter_by_date_range(
        events, calendar.FIRST_DAY, as_of - timedelta(days=1)
    )
    elapsed_hours = F.floor(
        seconds_between("started_at", "seen_until") / _SECONDS_PER_HOUR
    )
    by_type = Window.partitionBy("agent_type")
    survival = F.product(1 - F.col("completed") / F.col("running")).over(
        by_type.orderBy("hour")
    )
    return (
        compute_job_spans(prior_events)
        .withColumn("seen_until", F.coalesce("completed_at", midnight(as_of)))
        .groupBy("agent_type", elapsed_hours.alias("hour"))
        .agg(
            F.count("*").alias("last_seen"), F.count("completed_at").alias("completed")
        )
        .withColumn("running", F.sum("last_seen").over(by_type.orderBy(F.desc("hour"))))
        .where(F.col("completed") > 0)
        .select(
            "agent_type", "hour", "running", "completed", (1 - survival).alias("share")
        )
    )
