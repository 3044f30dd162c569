"""Anomaly detection for daily metrics.

A day's expected value is the product of its series' trend, a weekday factor and a holiday factor.
All three are estimated from the daily series, whose length is bounded by the calendar.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekledger.analytics.usage import compute_size_percentiles
from weekledger.functions.dates import weekday
from weekledger.functions.numbers import to_wide_decimal
from weekledger.operators.series import fill_gaps
from weekledger.period import ReportPeriod
from weekledger.reports.facts import COUNT_LABELS, activity_counts
from weekledger.sources.scratch import materialize
from weekledger.warehouse.calendar import FIRST_DAY
from weekledger.warehouse.events import filter_by_date_range

SERIES_KEYS = ("metric_type", "agent_type")

# The trend is a rolling median over this many weeks on each side, to be robust to long outages.
TREND_HALF_WINDOW_WEEKS = 6

# Values are clipped to this multiple of the trend when estimating weekday and holiday factors.
MAX_LEARNED_RATIO = 4

# A recurring day is a holiday if, in every observed year (two or more), activity fell to at most
# this fraction of the baseline, and by at least this many Poisson standard deviations.
HOLIDAY_SHARE = 0.8
HOLIDAY_DEVIATIONS = 2

# Pseudo-count that shrinks an agent type's holiday factor towards the factor pooled over all types.
SHARED_FACTOR_WEIGHT = 10

# Lines of code are bursty, so their noise is measured in units of this job size percentile.
LARGE_JOB_PERCENTILE = 95

# The median absolute deviation of a normal distribution, in standard deviations.
_MAD_PER_SIGMA = 0.6745


def daily_metrics(
    events: DataFrame, agent_loc: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Aggregate the review metrics by agent type and active day. LOC uses its reading's date."""
    day = F.col("event_date").alias("full_date")
    counts = (
        filter_by_date_range(events, start_date, end_date)
        .groupBy("agent_type", day)
        .agg(*activity_counts())
        .withColumnsRenamed(COUNT_LABELS)
        .unpivot(
            ["agent_type", "full_date"],
            list(COUNT_LABELS.values()),
            "metric_type",
            "value",
        )
    )
    loc_totals = (
        filter_by_date_range(agent_loc, start_date, end_date)
        .groupBy("agent_type", day, F.lit("loc").alias("metric_type"))
        .agg(F.sum(to_wide_decimal("metered_amount")).alias("value"))
    )
    metrics = counts.unionByName(loc_totals).where(F.col("value") != 0)
    return metrics.withColumn("value", F.col("value").cast("double"))


def detect_anomalies(
    events: DataFrame,
    agent_loc: DataFrame,
    period: ReportPeriod,
    threshold: float = 4.0,
) -> DataFrame:
    """Return the days in `period` whose absolute robust z-score is at least `threshold`.

    All earlier calendar days are used as history, so the period's start only filters the result.
    `score` is signed, and the three components of the expected value are included to explain it.
    """
    metrics = daily_metrics(events, agent_loc, FIRST_DAY, period.last_day)
    gap_filled = fill_gaps(
        metrics, SERIES_KEYS, "full_date", period.last_day, step_days=1
    )
    series = materialize(_with_trend_and_weekday(gap_filled))
    factors = ["trend", "weekday_factor", "holiday_factor"]
    modelled = (
        series.withColumn("kind", F.struct("agent_type"))
        .join(_holiday_factors(series), ["kind", "full_date"], "left")
        .fillna(1.0, ["holiday_factor"])
        .withColumn(
            "expected",
            F.col("trend") * F.col("weekday_factor") * F.col("holiday_factor"),
        )
    )
    (large_job_lines,) = compute_size_percentiles(agent_loc, LARGE_JOB_PERCENTILE)
    return (
        _with_anomaly_score(modelled, large_job_lines)
        .where((F.abs("score") >= threshold) & (F.col("full_date") >= period.first_day))
        .select(
            "full_date",
            *SERIES_KEYS,
            F.when(F.col("score") > 0, "spike").otherwise("drop").alias("direction"),
            "value",
            *[F.round(name, 2).alias(name) for name in ("expected", "score", *factors)],
        )
    )


def _recurrence_keys() -> Column:
    """Return a date's annual recurrence keys: month and day, and nth or last weekday of month."""
    day = F.col("full_date")
    nth = F.ceil(F.dayofmonth(day) / 7).cast("string")
    last = F.when(F.datediff(F.last_day(day), day) < 7, "last")
    floating_keys = [
        F.concat(F.date_format(day, "MM EEE "), ordinal) for ordinal in (nth, last)
    ]
    return F.array_compact(F.array(F.date_format(day, "MM dd"), *floating_keys))


def _clip_value() -> Column:
    return F.greatest(F.least("value", F.col("trend") * MAX_LEARNED_RATIO), F.lit(0.0))


def _with_trend_and_weekday(series: DataFrame) -> DataFrame:
    date_window = Window.partitionBy(*SERIES_KEYS).orderBy("full_date")
    offsets = range(-7 * TREND_HALF_WINDOW_WEEKS, 7 * TREND_HALF_WINDOW_WEEKS + 1, 7)
    weekly_means = F.array(
        *[F.lag("week_mean", days).over(date_window) for days in offsets]
    )
    median = F.get("around", (F.size("around") / 2).cast("int"))
    weekday_window = Window.partitionBy(*SERIES_KEYS, weekday("full_date"))
    factor = F.try_divide(
        *[F.sum(col).over(weekday_window) for col in (_clip_value(), "trend")]
    )
    return (
        series.withColumn(
            "week_mean", F.avg("value").over(date_window.rowsBetween(-3, 3))
        )
        .withColumn("around", F.sort_array(F.array_compact(weekly_means)))
        .withColumn("trend", F.greatest(median, F.lit(0.0)))
        .drop("week_mean", "around")
        .withColumn("weekday_factor", F.coalesce(factor, F.lit(1.0)))
    )


def _holiday_factors(series: DataFrame) -> DataFrame:
    """Estimate the `holiday_factor` for each agent type (`kind`) on each of its holidays.

    A recurring day is a holiday if counts drop on it every year, for that type or across all types.
    """
    baseline = F.col("trend") * F.col("weekday_factor")
    daily_totals = materialize(
        series.where(F.col("metric_type") != "loc")
        .groupBy(F.struct("agent_type").alias("kind"), "full_date")
        .agg(F.sum(_clip_value()).alias("seen"), F.sum(baseline).alias("usual"))
        .withColumn("occasion", F.explode(_recurrence_keys()))
    )
    observed, baseline = F.col("seen"), F.col("usual")
    sums = [F.sum(name).alias(name) for name in ("seen", "usual")]
    is_drop = observed <= F.least(
        HOLIDAY_SHARE * baseline, baseline - HOLIDAY_DEVIATIONS * F.sqrt(baseline)
    )
    is_holiday = (F.count("*") >= 2) & F.bool_and(is_drop)

    with_baseline = daily_totals.where(baseline > 0)
    per_type = with_baseline.groupBy("kind", "occasion").agg(
        *sums, is_holiday.alias("is_own")
    )
    pooled = (
        with_baseline.groupBy("occasion", "full_date")
        .agg(*sums)
        .groupBy("occasion")
        .agg(F.when(is_holiday, F.median(observed / baseline)).alias("shared"))
    )
    smoothed = observed + SHARED_FACTOR_WEIGHT * F.coalesce("shared", F.lit(1.0))
    factors = (
        per_type.join(pooled, "occasion")
        .where(F.col("is_own") | F.col("shared").isNotNull())
        .select(
            "kind",
            "occasion",
            (smoothed / (baseline + SHARED_FACTOR_WEIGHT)).alias("factor"),
        )
    )
    factors_by_day = daily_totals.join(factors, ["kind", "occasion"]).groupBy(
        "kind", "full_date"
    )
    return factors_by_day.agg(F.min("factor").alias("holiday_factor"))


def _with_anomaly_score(modelled: DataFrame, large_job_lines: int) -> DataFrame:
    """Add `score`, the robust z-score of each day's variance-stabilized residual.

    Counts use the Anscombe transform, under which Poisson noise has a standard deviation of 1; this
    is also the floor for every series. Lines of code are first divided by the size of a large job,
    so that one ordinary job of a rare agent type isn't flagged as a spike.
    """
    unit = F.when(F.col("metric_type") == "loc", large_job_lines).otherwise(1)

    def stabilize_variance(column: str) -> Column:
        return 2 * F.sqrt(F.greatest(column, F.lit(0.0)) / unit + 3 / 8)

    mad = F.percentile(F.abs("miss"), 0.5).over(Window.partitionBy(*SERIES_KEYS))
    sigma = F.greatest(mad / _MAD_PER_SIGMA, F.lit(1.0))
    residuals = modelled.withColumn(
        "miss", stabilize_variance("value") - stabilize_variance("expected")
    )
    return residuals.withColumn("score", F.col("miss") / sigma)
