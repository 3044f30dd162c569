"""Cross-plan consistency checks: related metrics must reconcile for any report period."""

from datetime import date

import pandas as pd
import pytest

from weekledger.period import ReportPeriod
from weekledger.plans import accounts, audits, jobs, reports, usage

# A non-default period that starts in week 53 and ends mid-week.
PERIOD = ReportPeriod(as_of=date(2025, 1, 15), first_week_id=202353)


@pytest.fixture(scope="module")
def run(spark, small_dir):
    def run_plan(plan, *index_cols: str, **options) -> pd.DataFrame:
        pdf = plan(spark, small_dir, **options).toArrow().to_pandas()
        return pdf.set_index(list(index_cols)).sort_index() if index_cols else pdf

    return run_plan


@pytest.fixture(scope="module")
def review(run) -> pd.DataFrame:
    """Return the weekly review values, pivoted to one column per metric."""
    pdf = run(
        reports.weekly_review_whole_weeks, "week_start", "metric_type", period=PERIOD
    )
    return pdf.t1w.unstack()


def test_review_covers_report_period(review):
    assert (review.index[0], review.index[-1]) == (date(2023, 12, 31), date(2025, 1, 5))


def test_net_growth_matches_change_in_active_accounts(run, review):
    growth = run(accounts.account_growth_weekly, "week_start", period=PERIOD)
    net_growth = growth.new_accounts + growth.returned_accounts - growth.lapsed_accounts
    assert list(net_growth[1:]) == list(review.active_account.diff()[1:])


def test_active_account_counts_match_across_plans(run, review):
    distinct = run(accounts.distinct_active_accounts, "week_start", period=PERIOD)
    lookback = run(
        reports.weekly_lookback_spans, "metric_type", "week_id", period=PERIOD
    )
    assert list(distinct.t1w_accounts) == list(review.active_account)
    assert (
        list(distinct.t4w_accounts[:-1])
        == list(lookback.last_4_weeks["active_account"])[1:]
    )


def test_row_reconciliation_matches_daily_facts_and_duplicate_counts(run):
    row_counts = run(audits.event_row_reconciliation, period=PERIOD)
    assert (
        row_counts.reported.sum()
        == run(reports.daily_facts, period=PERIOD).events.sum()
    )
    assert (
        row_counts.duplicates.sum()
        == (run(audits.duplicate_event_keys).copies - 1).sum()
    )


def test_weekly_loc_accrual_matches_monthly_total(run):
    accrued = run(usage.weekly_loc_accrual).net_lines.sum()
    assert accrued == pytest.approx(
        run(usage.account_monthly_loc).metered_lines.sum(), rel=1e-12
    )


def test_rate_and_mix_effects_sum_to_success_rate_change(run):
    cohorts = run(jobs.cohort_success_rate, "week_start")
    change = (100 * cohorts.completed_ever / cohorts.jobs_started).diff()
    effects = run(jobs.success_rate_mix_shift, "week_start")
    explained = (effects.rate_effect + effects.mix_effect).groupby("week_start").sum()
    assert list(explained) == pytest.approx(list(change[explained.index]), abs=1e-9)
