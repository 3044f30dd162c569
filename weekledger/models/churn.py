"""Churn prediction for recently active accounts."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekledger.models.fitting import fit_probability
from weekledger.sources.scratch import materialize
from weekledger.warehouse.calendar import FIRST_DAY

# An account is scored if it was active in the last RECENT_DAYS, and has churned if it shows no
# activity in the next HORIZON_DAYS. Its features cover the last LOOKBACK_DAYS.
RECENT_DAYS = 56
HORIZON_DAYS = 28
LOOKBACK_DAYS = 168


def score_accounts(events: DataFrame, cutoff: date) -> DataFrame:
    """Predict the churn `probability` of each recently active account as of 00:00 on `cutoff`.

    The model is trained on earlier cutoffs, one horizon apart, back to the start of the calendar.
    Its features are the days since the account's last activity and its recent active day counts.
    `churned` is the actual outcome, and the only column that depends on events after the cutoff.
    """
    snapshots = materialize(_build_snapshots(events, cutoff))
    count_columns = ("idle_days", "days_in_fortnight", "recent_days", "remembered_days")
    features = [F.col("idle_days"), *map(F.log1p, count_columns)]
    probability = fit_probability(
        snapshots.where(F.col("cutoffs_ago") > 0), features, "churned"
    )
    scored = snapshots.where(F.col("cutoffs_ago") == 0).withColumn(
        "probability", probability
    )
    return scored.select("account_id", "idle_days", "churned", "probability")


def _build_snapshots(events: DataFrame, cutoff: date) -> DataFrame:
    """Build point-in-time features and a churn label per recently active account and cutoff."""
    active_days = (
        events.select(
            "account_id", F.datediff(F.lit(cutoff), "event_date").alias("days_ago")
        )
        .where(F.col("account_id").isNotNull())
        .where(F.col("days_ago").between(1 - HORIZON_DAYS, (cutoff - FIRST_DAY).days))
        .distinct()
    )
    # Each day falls in the label window of one cutoff and the lookback windows of the next few.
    label_cutoff = F.ceil(F.col("days_ago") / HORIZON_DAYS)
    affected_cutoffs = F.sequence(
        label_cutoff - LOOKBACK_DAYS // HORIZON_DAYS, label_cutoff
    )
    days_before_cutoff = F.col("days_ago") - F.col("cutoffs_ago") * HORIZON_DAYS

    def count_active_days(window_days: int) -> Column:
        return F.count_if(days_before_cutoff.between(1, window_days))

    return (
        active_days.withColumn("cutoffs_ago", F.explode(affected_cutoffs))
        .where(F.col("cutoffs_ago") >= 0)
        .groupBy("account_id", "cutoffs_ago")
        .agg(
            F.min(F.when(days_before_cutoff > 0, days_before_cutoff))
            .cast("int")
            .alias("idle_days"),
            count_active_days(14).alias("days_in_fortnight"),
            count_active_days(RECENT_DAYS).alias("recent_days"),
            count_active_days(LOOKBACK_DAYS).alias("remembered_days"),
            (F.min(days_before_cutoff) > 0).alias("churned"),
        )
        .where(F.col("recent_days") > 0)
    )
