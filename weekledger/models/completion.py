"""Prediction, at a job's start time, of whether it will complete within a week."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekledger.analytics.jobs import (
    HOURS_PER_WEEK,
    completed_within,
    compute_job_spans,
)
from weekledger.functions.dates import date_of, is_weekend
from weekledger.models.fitting import fit_probability
from weekledger.operators.salting import salted_join
from weekledger.sources.scratch import materialize

# Target encoding smoothing: an agent type or account with this many jobs is shrunk by half.
PRIOR_JOBS = 20

FOLDS = 5


def score_jobs(events: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Predict the completion `probability` of each job started `start_date` through `end_date`.

    The model is trained on jobs whose one-week label window closed before `start_date`. Its
    features are target encodings of the agent type and account, and whether the job starts on a
    weekend. All of these are known at start time. `completed` is the actual outcome.
    """
    job_date = date_of("started_at")
    jobs = materialize(
        compute_job_spans(events)
        .where(job_date <= end_date)
        .withColumns(
            {
                "completed": completed_within(HOURS_PER_WEEK),
                "is_example": job_date < start_date - timedelta(weeks=1),
                "fold": F.pmod(F.xxhash64("job_id"), F.lit(FOLDS)).cast("int"),
            }
        )
    )
    label = F.col("completed").cast("int")
    base_rate = jobs.where("is_example").agg(F.avg(label)).first()[0] or 0.0
    residual = label - base_rate
    jobs = _with_target_encoding(jobs, "agent_type", residual, "type_record")
    jobs = _with_target_encoding(
        jobs, "account_id", residual - F.col("type_record"), "account_record"
    )

    features = [F.col("type_record"), F.col("account_record"), is_weekend(job_date)]
    probability = fit_probability(jobs.where("is_example"), features, "completed")
    scored = jobs.where(job_date >= start_date).withColumn("probability", probability)
    return scored.select("job_id", "started_at", "completed", "probability")


def _with_target_encoding(
    jobs: DataFrame, key: str, residual: Column, output_col: str
) -> DataFrame:
    """Add the mean `residual` of the training examples with the same `key`, shrunk towards zero.

    Training examples are encoded out-of-fold to prevent target leakage.
    """

    def sum_by_fold(value: Column) -> Column:
        fold_values = [
            F.when(F.col("fold") == fold, value).otherwise(0) for fold in range(FOLDS)
        ]
        return F.array(*map(F.sum, fold_values))

    def out_of_fold(total_col: str, folds_col: str) -> Column:
        in_fold = F.when(F.col("is_example"), F.get(folds_col, "fold")).otherwise(0)
        return F.col(total_col) - in_fold

    key_stats = (
        jobs.where("is_example")
        .groupBy(key)
        .agg(
            F.sum(residual).alias("sum"),
            F.count("*").alias("count"),
            sum_by_fold(residual).alias("fold_sums"),
            sum_by_fold(F.lit(1)).alias("fold_counts"),
        )
    )
    encoding = out_of_fold("sum", "fold_sums") / (
        out_of_fold("count", "fold_counts") + PRIOR_JOBS
    )
    joined = salted_join(jobs, key_stats, [key], ["job_id"], "left")
    return materialize(
        joined.select(*jobs.columns, F.coalesce(encoding, F.lit(0.0)).alias(output_col))
    )
