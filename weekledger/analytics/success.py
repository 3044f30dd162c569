"""Success rates of weekly job cohorts and decomposition of their week-over-week change."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekledger.analytics.jobs import (
    HOURS_PER_WEEK,
    completed_within,
    compute_job_spans,
)
from weekledger.functions.dates import week_start
from weekledger.functions.numbers import percent
from weekledger.sources.scratch import materialize


def compute_cohort_success(events: DataFrame) -> DataFrame:
    """Compute completion counts and the success rate by the week in which jobs first started."""
    is_same_week = week_start("completed_at") == week_start("started_at")
    return (
        compute_job_spans(events)
        .groupBy(week_start("started_at").alias("week_start"))
        .agg(
            F.count("*").alias("jobs_started"),
            F.count_if(is_same_week).alias("completed_same_week"),
            F.count_if(completed_within(HOURS_PER_WEEK)).alias("completed_in_7_days"),
            F.count("completed_at").alias("completed_ever"),
        )
        .withColumn("success_rate_pct", percent("completed_ever", "jobs_started"))
    )


def decompose_success_rate_change(events: DataFrame) -> DataFrame:
    """Decompose each week's change in cohort success rate into rate and mix effects per agent type.

    `rate_effect` comes from a change in the type's own success rate, and `mix_effect` from a change
    in its share of jobs when its rate differs from the average. Both are in percentage points and
    sum across agent types to the week's total change. Both weeks compared must have jobs.
    """
    cohort_week = week_start("started_at")
    is_completed = F.col("completed_at").isNotNull()
    is_current_week = F.col("is_now")
    count_exprs = {
        "jobs": F.count_if(is_current_week),
        "completed": F.count_if(is_current_week & is_completed),
        "previous_jobs": F.count_if(~is_current_week),
        "previous_completed": F.count_if(~is_current_week & is_completed),
    }
    counts_by_type = materialize(
        compute_job_spans(events)
        .withColumn("is_now", F.explode(F.lit([True, False])))
        .withColumn(
            "week_start",
            F.when(is_current_week, cohort_week).otherwise(F.date_add(cohort_week, 7)),
        )
        .groupBy("week_start", "agent_type")
        .agg(*[expr.alias(name) for name, expr in count_exprs.items()])
    )
    # One row per week, so these totals can be broadcast.
    weekly_totals = counts_by_type.groupBy("week_start").agg(
        *[F.sum(name).alias(f"all_{name}") for name in count_exprs]
    )
    comparable_weeks = weekly_totals.where(F.least("all_jobs", "all_previous_jobs") > 0)
    with_totals = counts_by_type.join(F.broadcast(comparable_weeks), "week_start")
    return with_totals.select(*counts_by_type.columns, *_rate_and_mix_effects())


def _rate_and_mix_effects() -> list[Column]:
    """Build the rate and mix effect columns, weighting each change by the other factor's mean.

    An agent type with no jobs in one of the two weeks uses its rate from the other week.
    """
    share = F.col("jobs") / F.col("all_jobs")
    prev_share = F.col("previous_jobs") / F.col("all_previous_jobs")
    overall_rate = F.col("all_completed") / F.col("all_jobs")
    prev_overall_rate = F.col("all_previous_completed") / F.col("all_previous_jobs")
    observed_rates = [
        F.try_divide("completed", "jobs"),
        F.try_divide("previous_completed", "previous_jobs"),
    ]
    rate = F.coalesce(*observed_rates)
    prev_rate = F.coalesce(*reversed(observed_rates))
    return [
        (50 * (rate - prev_rate) * (share + prev_share)).alias("rate_effect"),
        (
            50
            * (share - prev_share)
            * (rate + prev_rate - overall_rate - prev_overall_rate)
        ).alias("mix_effect"),
    ]
