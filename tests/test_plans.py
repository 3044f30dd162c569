"""Test every plan against its reference SQL statement and on empty input."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from tests.building import write_inputs
from tests.comparing import assert_same_rows, run_sql
from weekledger.plans import all_plans, sql
from weekledger.sources.inputs import INPUT_SCHEMAS

PLANS = all_plans()


def _run_selected_plans(
    request, spark: SparkSession, input_dir: str
) -> Iterator[dict[str, Future]]:
    """Run the plans for a class's selected tests concurrently, as serial runs leave cores idle."""

    def run_plan(name: str) -> pa.Table:
        return PLANS[name](spark, input_dir).toArrow()

    selected_tests = [item for item in request.session.items if item.cls is request.cls]
    plan_names = [test.callspec.params["name"] for test in selected_tests]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_plan, name) for name in plan_names}
    pool.shutdown(cancel_futures=True)


class TestOnSampleLogs:
    @pytest.fixture(scope="class")
    @staticmethod
    def results(request, spark, small_dir):
        yield from _run_selected_plans(request, spark, small_dir)

    @pytest.mark.parametrize("name", sql.statement_names())
    def test_plan_matches_reference_sql(self, name, results, small_dir):
        assert_same_rows(results[name].result(), run_sql(name, small_dir))


class TestOnMessyLogsAsIfLarge:
    @pytest.fixture(scope="class")
    @staticmethod
    def results(request, spark_as_if_large, messy_dir):
        yield from _run_selected_plans(request, spark_as_if_large, messy_dir)

    @pytest.mark.parametrize("name", sql.statement_names())
    def test_plan_matches_reference_sql(self, name, results, messy_dir):
        assert_same_rows(results[name].result(), run_sql(name, messy_dir))


class TestOnEmptyLogs:
    @pytest.fixture(scope="class")
    @staticmethod
    def results(request, spark, tmp_path_factory):
        tables = {name: [] for name in INPUT_SCHEMAS}
        empty_dir = write_inputs(tmp_path_factory.mktemp("empty"), **tables)
        yield from _run_selected_plans(request, spark, empty_dir)

    @pytest.mark.parametrize("name", PLANS)
    def test_plan_returns_no_entity_rows_and_zero_counts(self, name, results):
        result = results[name].result()
        if {"account_id", "job_id", "agent_id"} & set(result.column_names):
            assert result.num_rows == 0
        for count_col in {"jobs_started", "active_accounts", "t1w"} & set(
            result.column_names
        ):
            assert set(result[count_col].to_pylist()) <= {0}
