"""Audits of meter readings against the event log, the stored table and each other."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekledger.analytics.jobs import filter_job_events
from weekledger.analytics.usage import compute_size_percentiles
from weekledger.functions.logic import any_of, first_true_name
from weekledger.operators.salting import salted_join
from weekledger.sources.scratch import materialize
from weekledger.warehouse.metering import METER_KEY, READING_ORDER, standardise_readings


def reconcile_jobs(events: DataFrame, raw_loc: DataFrame) -> DataFrame:
    """Find metered jobs with no events or no completion, and completed jobs with no readings."""
    event_stats = (
        filter_job_events(events)
        .groupBy("job_id")
        .agg(
            F.count("*").alias("events"),
            F.max("event_timestamp").alias("last_event_at"),
            F.count_if("is_job_complete").alias("completions"),
        )
    )
    reading_stats = (
        standardise_readings(raw_loc)
        .where(F.col("job_id").isNotNull())
        .groupBy("job_id")
        .agg(
            F.count("*").alias("readings"),
            F.max("event_timestamp").alias("last_reading_at"),
        )
    )
    has_readings = F.col("readings") > 0
    has_completed = F.col("completions") > 0
    finding = (
        F.when(F.col("events") == 0, "no_events")
        .when(has_readings & ~has_completed, "unfinished")
        .when(~has_readings & has_completed, "unmetered")
        .alias("finding")
    )
    return (
        event_stats.join(reading_stats, "job_id", "full")
        .fillna(0, ["events", "readings"])
        .select(
            "job_id", finding, "events", "readings", "last_event_at", "last_reading_at"
        )
        .dropna(subset=["finding"])
    )


def find_ambiguous_meters(raw_loc: DataFrame) -> DataFrame:
    """Find meters whose latest amount depends on agent type normalisation or tie-breaking."""
    readings = standardise_readings(
        raw_loc.dropna(subset=list(METER_KEY)).withColumn(
            "spelling", F.col("agent_type")
        )
    )
    amount = F.col("metered_amount")

    def get_latest_amount(tiebreaker: Column) -> Column:
        return F.max_by(amount, F.struct("event_timestamp", tiebreaker))

    candidates = (
        readings.groupBy(*METER_KEY, "spelling")
        .agg(
            F.max(F.struct(*READING_ORDER, amount)).alias("latest"),
            # Bitwise NOT reverses the sort order and, unlike negation, cannot overflow.
            get_latest_amount(tiebreaker=F.bitwise_not(amount)).alias("lowest"),
            get_latest_amount(tiebreaker=amount).alias("highest"),
        )
        .groupBy(*METER_KEY)
        .agg(
            F.count("*").alias("spellings"),
            F.max("latest")["metered_amount"].alias("chosen_amount"),
            F.min("lowest").alias("lowest_candidate"),
            F.max("highest").alias("highest_candidate"),
        )
    )
    amount_columns = ["chosen_amount", "lowest_candidate", "highest_candidate"]
    return (
        candidates.join(_count_tied_amounts(readings), list(METER_KEY))
        .where((F.col("spellings") > 1) | (F.col("tied_amounts") > 1))
        .select(*METER_KEY, "spellings", "tied_amounts", *amount_columns)
    )


def _count_tied_amounts(readings: DataFrame) -> DataFrame:
    """Count the distinct amounts at each meter's latest timestamp."""
    return (
        readings.groupBy(*METER_KEY, "metered_amount")
        .agg(F.max("event_timestamp").alias("last_read_at"))
        .groupBy(*METER_KEY, "last_read_at")
        .count()
        .groupBy(*METER_KEY)
        .agg(F.max_by("count", "last_read_at").alias("tied_amounts"))
    )


def find_unsafe_upserts(stored: DataFrame, latest: DataFrame) -> DataFrame:
    """Dry-run the metering upsert and return stored rows it would regress or partially update.

    The upsert overwrites the amount and date even with older values, and never updates `agent_id`.
    """
    value_columns = ["agent_id", "metered_amount", "event_date"]
    updates = latest.select(
        *METER_KEY, *[F.col(name).alias(f"new_{name}") for name in value_columns]
    )
    unsafe_conditions = {
        "goes_back_in_time": F.col("new_event_date") < F.col("event_date"),
        "lowers_amount": F.col("new_metered_amount") < F.col("metered_amount"),
        "keeps_stale_agent": ~F.col("new_agent_id").eqNullSafe(F.col("agent_id")),
    }
    salt_columns = [*value_columns, F.spark_partition_id()]
    matched = salted_join(
        stored.select(*METER_KEY, *value_columns), updates, METER_KEY, salt_columns
    )
    return matched.withColumns(unsafe_conditions).where(
        any_of(unsafe_conditions.values())
    )


def find_outlier_readings(agent_loc: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Find latest readings that are negative or implausibly large.

    The threshold is an interquartile range (IQR) fence on a log scale:
    `Q3 * max(Q3 / Q1, 2) ** iqr_multiplier`. Quartiles make it robust to a few extreme readings.
    """
    readings = materialize(agent_loc)
    amount = F.col("metered_amount")
    q1, q3 = compute_size_percentiles(readings, 25, 75)
    threshold = q3 * max(q3 / q1, 2.0) ** iqr_multiplier
    outlier_reason = first_true_name(
        {"negative": amount < 0, "too_large": amount > threshold}
    )
    checked = readings.drop("date_key").withColumns(
        {"fault": outlier_reason, "max_plausible": F.lit(threshold)}
    )
    return checked.dropna(subset=["fault"])
