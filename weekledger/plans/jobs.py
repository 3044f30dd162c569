"""Plans for job, status and error analytics."""

from pyspark.sql import DataFrame, SparkSession

from weekledger.analytics import errors, jobs, stages, statuses, success
from weekledger.functions.numbers import cast_decimals_to_double
from weekledger.period import ReportPeriod
from weekledger.plans.inputs import DEFAULT_PERIOD, Inputs, Source


def job_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Write one row per job with its account, time span, last status, errors and transformed LOC."""
    inputs = Inputs(spark, source)
    summary_df = jobs.summarise_jobs(inputs.events, inputs.agent_loc)
    return inputs.warehouse.publish("job_summary", summary_df)


def cohort_success_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the share of jobs started in each week that went on to complete."""
    return cast_decimals_to_double(
        success.compute_cohort_success(Inputs(spark, source).events)
    )


def success_rate_mix_shift(spark: SparkSession, source: Source) -> DataFrame:
    """Decompose success rate changes into rate and mix effects across agent types."""
    return success.decompose_success_rate_change(Inputs(spark, source).events)


def job_duration_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact percentiles of start-to-completion time per week and agent type."""
    return jobs.compute_duration_percentiles(Inputs(spark, source).events)


def job_stage_durations(spark: SparkSession, source: Source) -> DataFrame:
    """Compute entered and finished job counts and durations per week and stage."""
    return stages.compute_stage_durations(Inputs(spark, source).events)


def job_completion_curve(
    spark: SparkSession, source: Source, *, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Estimate the share of jobs completed by each hour per agent type, censoring open jobs."""
    return stages.estimate_completion_curve(Inputs(spark, source).events, period.as_of)


def job_attempts(spark: SparkSession, source: Source) -> DataFrame:
    """Sessionize each job's events into attempts, one per start, with their outcomes."""
    return jobs.sessionize_attempts(Inputs(spark, source).events)


def stuck_jobs(
    spark: SparkSession, source: Source, *, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Find jobs that started, never ended and have had no events for over a week."""
    return jobs.find_stuck_jobs(Inputs(spark, source).events, period.as_of)


def peak_concurrent_jobs(
    spark: SparkSession, source: Source, *, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Compute the peak number of concurrent jobs per day."""
    return jobs.compute_peak_concurrency(Inputs(spark, source).raw_events, period)


def job_status_history(spark: SparkSession, source: Source) -> DataFrame:
    """Write each job's status history with valid-from and valid-to timestamps (SCD type 2)."""
    inputs = Inputs(spark, source)
    return inputs.warehouse.publish(
        "job_status_history", statuses.build_status_history(inputs.events)
    )


def job_status_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise the frequency of each status transition and the time spent in the prior status."""
    return statuses.summarise_status_transitions(Inputs(spark, source).events)


def status_completion_chance(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the probability of eventual completion from each status, including retries."""
    return statuses.estimate_completion_probabilities(Inputs(spark, source).events)


def weekly_error_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute error and timeout metrics per week and agent type."""
    return cast_decimals_to_double(
        errors.weekly_error_rates(Inputs(spark, source).events)
    )


def error_signatures(spark: SparkSession, source: Source) -> DataFrame:
    """Group errors by signature, masking numbers and ids, and report how widespread each is."""
    return errors.summarise_error_signatures(Inputs(spark, source).events)


def agent_error_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each agent's errors with its peers' and flag unusually high error rates."""
    return errors.build_agent_scorecard(Inputs(spark, source).events)
