"""Audits of IDs that differ only in formatting, and of their effect on the review's counts.

The warehouse compares IDs verbatim, so each variant counts as a separate account or job.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekledger.analytics.jobs import EVENT_ORDER
from weekledger.functions.dates import week_start
from weekledger.operators.salting import salted_join
from weekledger.reports.facts import COUNT_LABELS, explode_metric_ids
from weekledger.sources.schemas import ACCOUNT_ID_DIGITS, GUID_FORMAT, ID_FORMATS
from weekledger.sources.scratch import materialize


def normalise_id(column: str, is_account: Column) -> Column:
    """Strip dashes and spaces from an account number and zero-pad it, or lowercase a GUID.

    Any other value is returned unchanged.
    """
    digits = F.translate(column, "- ", "")
    is_number = digits.rlike(rf"\A[0-9]{{1,{ACCOUNT_ID_DIGITS}}}\z")
    return (
        F.when(is_account & is_number, F.lpad(digits, ACCOUNT_ID_DIGITS, "0"))
        .when(~is_account & F.col(column).rlike(GUID_FORMAT), F.lower(column))
        .otherwise(F.col(column))
    )


def find_id_variants(raw_events: DataFrame) -> DataFrame:
    """Find non-canonical IDs, with row counts for both the variant and its canonical form."""
    counts = materialize(
        raw_events.unpivot([], list(ID_FORMATS), "column_name", "raw_value")
        .groupBy("column_name", "raw_value")
        .agg(F.count("*").alias("raw_rows"))
    )
    canonical_id = normalise_id("raw_value", F.col("column_name") == "account_id")
    variants = counts.withColumn("canonical_value", canonical_id).where(
        canonical_id != F.col("raw_value")
    )
    canonical_counts = counts.toDF("column_name", "canonical_value", "canonical_rows")
    return (
        salted_join(
            variants,
            canonical_counts,
            ["column_name", "canonical_value"],
            ["raw_value"],
            "left",
        )
        .select(
            "column_name", "raw_value", "canonical_value", "raw_rows", "canonical_rows"
        )
        .fillna(0, ["canonical_rows"])
    )


def measure_variant_overcount(events: DataFrame) -> DataFrame:
    """Compare reported counts with counts after ID normalisation, per active week and metric."""
    is_account = F.col("metric_type") == COUNT_LABELS["active_accounts"]
    return (
        explode_metric_ids(
            events.withColumn("week_start", week_start("event_date")), "week_start"
        )
        .distinct()
        .groupBy("week_start", "metric_type")
        .agg(
            F.count("*").alias("reported"),
            F.count_distinct(normalise_id("id", is_account)).alias("merged"),
        )
        .withColumn("overcount", F.col("reported") - F.col("merged"))
    )


def find_account_conflicts(events: DataFrame) -> DataFrame:
    """Find jobs whose events reference multiple accounts, so their usage may be misattributed.

    `booked_account` is the earliest account, which statements use. `main_account` has the most
    events, with ties broken by `account_id` in code point order.
    """
    canonical_id = normalise_id("account_id", is_account=F.lit(True))
    return (
        events.dropna(subset=["job_id", "account_id"])
        .groupBy("job_id", "account_id")
        .agg(F.count("*").alias("events"), F.min(F.struct(*EVENT_ORDER)).alias("first"))
        .groupBy("job_id")
        .agg(
            F.count("*").alias("accounts"),
            F.min_by("account_id", "first").alias("booked_account"),
            F.min_by("account_id", F.struct(-F.col("events"), "account_id")).alias(
                "main_account"
            ),
            (F.min(canonical_id) == F.max(canonical_id)).alias("are_variants"),
        )
        .where(F.col("accounts") > 1)
    )
