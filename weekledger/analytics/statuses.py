"""Job status history, transitions and completion probabilities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekledger.analytics.jobs import EVENT_ORDER, filter_job_events
from weekledger.functions.dates import seconds_between
from weekledger.functions.vocabulary import COMPLETED
from weekledger.operators import ordered
from weekledger.operators.absorption import absorption_probabilities
from weekledger.operators.percentiles import exact_percentiles
from weekledger.operators.salting import salted_join
from weekledger.sources.scratch import materialize


def _collapse_status_runs(events: DataFrame) -> DataFrame:
    """Collapse each run of a job's consecutive events with the same status into one row.

    Each run is represented by its first event. Its end time and event count are derived from
    the timestamp and position of the next run's first event.
    """
    status = F.col("job_status")
    timeline = (
        filter_job_events(events)
        .where(status.isNotNull())
        .select("job_id", *EVENT_ORDER, status)
    )
    completion_flag = (status == COMPLETED).cast("int")
    runs = (
        ordered.slice_in_order(timeline, ["job_id"], EVENT_ORDER)
        .scan(
            status_before=ordered.previous(status),
            position=ordered.running_count(),
            last_position=ordered.total(F.lit(1)),
        )
        .where(~status.eqNullSafe(F.col("status_before")))
        .scan(
            period_no=ordered.running_count(),
            completions=ordered.running_sum(completion_flag),
            next_run=ordered.lead_value(
                F.struct("job_status", "event_timestamp", "position")
            ),
        )
    )
    end_position = F.coalesce("next_run.position", F.col("last_position") + 1)
    return runs.rows.select(
        "job_id",
        F.col("period_no").cast("int"),
        "job_status",
        F.col("event_timestamp").alias("valid_from"),
        F.col("next_run.event_timestamp").alias("valid_to"),
        (end_position - F.col("position")).alias("events"),
        F.col("next_run.job_status").alias("next_status"),
        (F.col("completions") > completion_flag).alias("is_after_completion"),
    )


def build_status_history(events: DataFrame) -> DataFrame:
    """Return each job's status periods, numbered from 1, without gaps or overlaps."""
    periods = _collapse_status_runs(events).withColumn(
        "is_current", F.col("valid_to").isNull()
    )
    return periods.drop("next_status", "is_after_completion")


def summarise_status_transitions(events: DataFrame) -> DataFrame:
    """Compute each status transition's frequency and median time spent in the source status."""
    counts = (
        _collapse_status_runs(events)
        .dropna(subset=["next_status"])
        .groupBy(
            F.col("job_status").alias("from_status"),
            F.col("next_status").alias("to_status"),
            seconds_between("valid_from", "valid_to").alias("stay"),
            "job_id",
        )
        .count()
    )
    group_keys = ["from_status", "to_status"]
    aggregations = [
        F.sum("count").alias("moves"),
        F.count_distinct("job_id").alias("jobs"),
    ]
    percentiles = {"median_stay_seconds": 50}
    transitions = materialize(
        exact_percentiles(
            counts, group_keys, ["stay", "job_id"], percentiles, aggregations
        )
    )
    outgoing_totals = transitions.groupBy("from_status").agg(
        F.sum("moves").alias("departures")
    )
    share = (F.col("moves") / F.col("departures")).alias("share")
    joined = salted_join(transitions, outgoing_totals, ["from_status"], ["to_status"])
    return joined.select(*group_keys, "moves", "jobs", share, "median_stay_seconds")


def estimate_completion_probabilities(events: DataFrame) -> DataFrame:
    """Return the visit count and probability of eventual completion for each status.

    Transitions up to each job's first completion are modelled as a single Markov chain.
    """
    transitions = materialize(
        _collapse_status_runs(events)
        .where(~F.col("is_after_completion"))
        .groupBy(
            F.col("job_status").alias("source"), F.col("next_status").alias("target")
        )
        .agg(F.count("*").alias("weight"))
    )
    visits = transitions.groupBy(F.col("source").alias("state")).agg(
        F.sum("weight").alias("visits")
    )
    probabilities = visits.join(
        absorption_probabilities(transitions, COMPLETED), "state"
    )
    return probabilities.withColumnRenamed("state", "job_status")
