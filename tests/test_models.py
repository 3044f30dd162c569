"""Tests for the predictive models: label correctness, out-of-time accuracy and data leakage."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.building import create_clean_events_df, event
from tests.comparing import collect_rows, sql_rows, collect_values
from weekledger.models import churn, completion, forecast, segments
from weekledger.plans import jobs, models
from weekledger.plans.inputs import Inputs

CUTOFF = date(2026, 1, 25)


def _auc(labels: pd.Series, scores: pd.Series) -> float:
    """Compute the area under the ROC curve, counting ties as half."""
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


@pytest.fixture(scope="module")
def events(spark, medium_dir):
    return Inputs(spark, medium_dir).events


@pytest.mark.parametrize(
    ("plan", "facts"),
    [
        (models.job_completion_model, "job_outcomes"),
        (models.account_churn_model, "account_outcomes"),
        (models.account_jobs_forecast, "forecast_weeks"),
        (models.account_usage_segments, "account_usage"),
    ],
)
def test_messy_logs_yield_expected_facts_and_valid_predictions(
    spark, messy_dir, plan, facts
):
    rows = collect_rows(plan(spark, messy_dir))
    assert [row[:-1] for row in rows] == sorted(sql_rows(facts, messy_dir))
    assert rows and all(0 <= row[-1] < float("inf") for row in rows)


def test_job_scores_are_calibrated_and_beat_agent_type_baseline(spark, large_dir):
    scored = models.job_completion_model(spark, large_dir).toArrow().to_pandas()
    baseline = scored.job_id.map(dict(sql_rows("completion_rate_by_type", large_dir)))
    baseline_auc = _auc(scored.completed, baseline.fillna(baseline.mean()))
    assert _auc(scored.completed, scored.probability) > baseline_auc
    assert scored.probability.mean() == pytest.approx(scored.completed.mean(), abs=0.05)


def test_job_scores_ignore_events_after_job_start(events):
    start_date = date(2025, 7, 1)
    end_date = date(2026, 2, 20)
    masked_df = events.where((F.col("event_date") < start_date) | F.col("is_job_start"))
    full_scores_df, masked_scores_df = (
        completion.score_jobs(df, start_date, end_date) for df in (events, masked_df)
    )
    assert collect_rows(full_scores_df, "job_id", "probability") == collect_rows(
        masked_scores_df, "job_id", "probability"
    )


def test_churn_scores_beat_idle_days_baseline(spark, large_dir):
    scored = models.account_churn_model(spark, large_dir).toArrow().to_pandas()
    assert _auc(scored.churned, scored.probability) > _auc(
        scored.churned, scored.idle_days
    )


def test_forecast_is_no_worse_than_four_week_mean_baseline(spark, large_dir):
    weeks = models.account_jobs_forecast(spark, large_dir).toArrow().to_pandas()
    squared_errors = {
        name: ((weeks[name] - weeks.jobs_started) ** 2).sum()
        for name in weeks.columns[-2:]
    }
    assert squared_errors["forecast"] <= squared_errors["baseline"]


@pytest.mark.parametrize(
    "predict", [churn.score_accounts, forecast.forecast_started_jobs]
)
def test_account_predictions_ignore_future_events_and_row_order(events, predict):
    history_df = events.where(F.col("event_date") < CUTOFF).repartition(3)
    with_future_df, without_future_df = (
        predict(df, CUTOFF) for df in (events, history_df)
    )
    columns = ["account_id", without_future_df.columns[-1]]
    assert collect_rows(with_future_df, *columns) == collect_rows(
        without_future_df, *columns
    )


@pytest.mark.parametrize(
    "predict", [churn.score_accounts, forecast.forecast_started_jobs]
)
def test_account_predictions_use_full_history(events, predict):
    recent_df = events.where(F.col("event_date") >= date(2023, 11, 1))
    full_df, truncated_df = (predict(df, CUTOFF) for df in (events, recent_df))
    assert collect_values(full_df, full_df.columns[-1]) != collect_values(
        truncated_df, truncated_df.columns[-1]
    )


def test_forecast_rejects_non_sunday_cutoff(events):
    with pytest.raises(ValueError, match="Sunday"):
        forecast.forecast_started_jobs(events, date(2026, 1, 26))


def test_segments_are_compact_converged_and_deterministic(events):
    segments_df = segments.usage_segments(events)
    accounts = segments_df.orderBy("jobs", "account_id").toArrow().to_pandas()
    features = np.c_[
        np.log1p(accounts.jobs), np.log1p(accounts.active_weeks), accounts.error_share
    ]
    features = (features - features.mean(axis=0)) / features.std(axis=0)

    def compute_squared_distances(assignments: np.ndarray) -> np.ndarray:
        centroids = np.array(
            [features[assignments == cluster].mean(axis=0) for cluster in range(5)]
        )
        return ((features[:, None] - centroids) ** 2).sum(axis=2)

    indices = np.arange(len(features))
    labels = accounts.segment.to_numpy()
    job_quintiles = indices * 5 // len(features)
    assert (compute_squared_distances(labels).argmin(axis=1) == labels).mean() >= 0.99
    assert (
        compute_squared_distances(labels)[indices, labels].sum()
        <= 0.8 * compute_squared_distances(job_quintiles)[indices, job_quintiles].sum()
    )
    assert collect_rows(segments.usage_segments(events.repartition(3))) == collect_rows(
        segments_df
    )


def test_accounts_with_identical_usage_share_one_segment(spark):
    events_df = create_clean_events_df(
        spark, *[event("2024-01-08", job=name, account=name) for name in "abc"]
    )
    assert collect_values(segments.usage_segments(events_df), "segment") == [0, 0, 0]


def test_completion_probabilities_satisfy_markov_chain_equations(spark, messy_dir):
    transitions = sql_rows("status_moves", messy_dir)
    rows = jobs.status_completion_chance(spark, messy_dir).collect()
    probabilities = {row.job_status: row.chance for row in rows}
    assert set(probabilities) == {status for status, _ in transitions}
    for status, count, probability in rows:
        successor_probabilities = [
            probabilities.get(target, 0)
            for source, target in transitions
            if source == status
        ]
        assert count == len(successor_probabilities)
        assert probability == (
            1
            if status == "completed"
            else pytest.approx(np.mean(successor_probabilities))
        )
