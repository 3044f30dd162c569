"""Weekly business review with week-over-week, trailing four-week and year-to-date metrics.

Column prefixes give the time window: `t1w` is the week, `t4w` the trailing four weeks and `ytd`
the year to date.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekledger.functions.numbers import to_wide_decimal, ratio
from weekledger.functions.trends import Trend
from weekledger.reports.facts import WEEK_KEYS

_ROW_ORDER = ("week_id", "year")


class Metric(NamedTuple):
    """Definition of a metric in the weekly review."""

    label: str
    fact: str
    value_name: str
    change_name: str
    unit: int = 1
    adds_up_over_weeks: bool = True


# Reported metrics: label, source fact column, and column names in the wide comparison table.
METRICS = (
    Metric("job_started", "jobs_started", "jobs_started", "jobs_started_pct"),
    Metric("job_completed", "jobs_completed", "jobs_completed", "jobs_completed_pct"),
    Metric(
        "active_account",
        "active_accounts_weekly",
        "active_accounts",
        "active_accounts_pct",
        adds_up_over_weeks=False,
    ),
    Metric("loc", "loc_transformed", "loc_transformed", "loc_pct", unit=1000),
)


def weekly_comparisons(facts: DataFrame) -> DataFrame:
    """Return one wide row per weekly fact row with all comparisons, including success rate."""
    trend = Trend(_ROW_ORDER, "year")
    rate_column = "success_rate_pct"
    additive_metrics = [metric for metric in METRICS if metric.adds_up_over_weeks]
    return facts.select(
        *_ROW_ORDER,
        *[F.col(m.fact).alias(f"t1w_{m.value_name}") for m in METRICS],
        F.col(rate_column).alias("t1w_success_rate_pct"),
        *[trend.change(m.fact).alias(f"t1w_{m.change_name}") for m in METRICS],
        (F.col(rate_column) - trend.previous(rate_column)).alias("t1w_success_delta"),
        *[
            trend.trailing_sum(m.fact).alias(f"t4w_{m.value_name}")
            for m in additive_metrics
        ],
        trend.trailing_mean(rate_column).alias("t4w_success_rate_avg_pct"),
        *[
            trend.trailing_change(m.fact).alias(f"t4w_{m.change_name}")
            for m in additive_metrics
        ],
        *[trend.year_sum(m.fact).alias(f"ytd_{m.value_name}") for m in METRICS],
        trend.year_mean(rate_column).alias("ytd_success_rate_avg_pct"),
    )


def weekly_review(facts: DataFrame) -> DataFrame:
    """Build the long-format review: one row per weekly fact row and metric, latest week first.

    LOC is reported in thousands. Active accounts have no four-week values because weekly distinct
    counts are not additive. `ytd_pct` is reserved and always null.
    """
    metric_structs = [
        F.struct(
            F.lit(metric.label).alias("metric_type"),
            to_wide_decimal(metric.fact).alias("value"),
            F.lit(metric.unit).alias("unit"),
            F.lit(metric.adds_up_over_weeks).alias("adds_up"),
        )
        for metric in METRICS
    ]
    trend = Trend(_ROW_ORDER, "year", keys=["metric_type"])
    is_additive = F.col("adds_up")

    def scale_to_unit(value: Column) -> Column:
        return ratio(value, F.col("unit"))

    measures = {
        "t1w": scale_to_unit(F.col("value")),
        "t1w_pct": trend.change("value"),
        "t4w": F.when(is_additive, scale_to_unit(trend.trailing_sum("value"))),
        "t4w_pct": F.when(is_additive, trend.trailing_change("value")),
        "ytd": scale_to_unit(trend.year_sum("value")),
        "ytd_pct": F.lit(None),
    }
    output_columns = [
        expr.cast("double").alias(name) for name, expr in measures.items()
    ]
    long_df = facts.select(*WEEK_KEYS, F.inline(F.array(*metric_structs)))
    return sort_review(long_df.select(*WEEK_KEYS, "metric_type", *output_columns))


def sort_review(review: DataFrame) -> DataFrame:
    """Sort the review for display: latest week first, then by metric."""
    return review.orderBy(F.desc("week_id"), "metric_type", F.desc("year"))
