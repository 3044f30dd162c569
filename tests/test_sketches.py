"""Test sketch-based estimates against exact results."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.building import (
    LONG_MAX,
    event,
    create_latest_readings_df,
    raw_events,
    reading,
)
from tests.comparing import assert_same_rows, collect_rows, sql_rows
from weekledger.analytics import sketches
from weekledger.period import ReportPeriod
from weekledger.plans import previews

FIRST_WEEK = ReportPeriod(date(2024, 1, 14))


@pytest.fixture(params=["messy_dir", "medium_dir"])
def input_dir(request) -> str:
    return request.getfixturevalue(request.param)


def _assert_estimates_close(estimated: list[tuple], exact: list[tuple]) -> None:
    assert [row[0] for row in estimated] == [row[0] for row in exact]
    for (_, *estimates), (_, *counts) in zip(estimated, exact):
        for estimate, count in zip(estimates, counts, strict=True):
            assert abs(estimate - count) <= (0.05 * count + 2 if count else 0)


def test_approx_weekly_facts_are_within_error_bound(spark, input_dir):
    estimated_df = previews.approx_weekly_facts(spark, input_dir)
    _assert_estimates_close(
        collect_rows(estimated_df), sql_rows("exact_weekly_counts", input_dir)
    )


def test_approx_rolling_accounts_are_within_error_bound(spark, input_dir):
    estimated_df = previews.approx_rolling_active_accounts(spark, input_dir)
    _assert_estimates_close(
        collect_rows(estimated_df), sql_rows("exact_rolling_accounts", input_dir)
    )


def test_estimates_stay_accurate_when_cardinality_exceeds_sketch_size(spark):
    cardinality = 200_000
    events_df = (
        raw_events(spark, event("2024-01-08", "started"))
        .withColumn("number", F.explode(F.sequence(F.lit(1), F.lit(cardinality))))
        .withColumns(
            {name: F.col("number").cast("string") for name in ("job_id", "account_id")}
        )
    )
    estimated_df = sketches.estimate_weekly_metrics(events_df, FIRST_WEEK)
    _assert_estimates_close(
        collect_rows(estimated_df), [(date(2024, 1, 7), cardinality, 0, cardinality)]
    )
    duplicated_df = events_df.union(events_df).repartition(5)
    assert_same_rows(
        sketches.estimate_weekly_metrics(duplicated_df, FIRST_WEEK), estimated_df
    )

    daily_sketches_df = sketches.build_daily_account_sketches(events_df)
    january_estimate = sketches.estimate_active_accounts(
        daily_sketches_df, date(2024, 1, 1), date(2024, 1, 31)
    )
    assert january_estimate == pytest.approx(cardinality, rel=0.05)


def test_job_size_quantile_rank_error_is_within_half_a_percent(spark, input_dir):
    job_sizes = sql_rows("sorted_job_sizes", input_dir)
    amounts_by_group = {(month, kind): amounts for month, kind, amounts in job_sizes}
    estimated_rows = previews.approx_job_size_quantiles(spark, input_dir).collect()
    assert len(estimated_rows) == len(amounts_by_group)
    for month, kind, job_count, *estimates in estimated_rows:
        amounts = amounts_by_group[month, kind]
        assert job_count == len(amounts)
        for estimate, quantile in zip(estimates, (0.5, 0.9, 0.99), strict=True):
            min_rank = max(math.floor((quantile - 0.005) * job_count), 1)
            assert (
                amounts[min_rank - 1]
                <= estimate
                <= amounts[math.ceil((quantile + 0.005) * job_count) - 1]
            )


def test_quantile_rank_error_is_bounded_for_many_values_near_long_max(spark):
    row_count = 200_000
    readings_df = (
        create_latest_readings_df(spark, reading("2024-01-08", LONG_MAX))
        .withColumn("below", F.explode(F.sequence(F.lit(0), F.lit(row_count - 1))))
        .withColumn("metered_amount", F.col("metered_amount") - F.col("below"))
    )
    row = sketches.estimate_job_size_quantiles(readings_df.repartition(7)).first()
    ranks = [
        1 - (LONG_MAX - amount) / row_count for amount in (row.p50, row.p90, row.p99)
    ]
    assert ranks == pytest.approx([0.5, 0.9, 0.99], abs=0.005)


def test_noisy_keys_match_exact_heavy_hitters_at_one_percent_threshold(
    spark, input_dir
):
    noisy_keys_df = previews.approx_noisy_keys(spark, input_dir)
    assert collect_rows(noisy_keys_df) == sql_rows("exact_noisy_keys", input_dir)
