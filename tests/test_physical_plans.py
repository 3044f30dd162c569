"""Test the physical plan properties that determine whether jobs scale."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame

from tests.building import event, raw_events
from tests.comparing import collect_values
from weekledger.operators.keyed import first_per_absent_key
from weekledger.plans import accounts, jobs, reports
from weekledger.sources.table import Table
from weekledger.warehouse.events import filter_by_date_range, load_clean_events


@pytest.fixture
def plan_of(capsys, configure, as_if_large):
    configure({"spark.sql.maxMetadataStringLength": 2000})

    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def _find_plan_nodes(plan: str, pattern: str) -> list[str]:
    return [node for node in plan.splitlines() if re.search(pattern, node)]


def test_review_scans_each_log_once_with_pushdown_and_column_pruning(
    spark, messy_dir, plan_of
):
    plan = plan_of(reports.weekly_review(spark, messy_dir))
    (events_scan,) = _find_plan_nodes(plan, "FileScan.*raw_agent_events")
    (readings_scan,) = _find_plan_nodes(plan, "FileScan.*raw_agent_loc")
    assert "GreaterThanOrEqual(event_timestamp,2024-01-07" in events_scan
    assert not re.search(
        "error|job_status|source_file", events_scan.partition("ReadSchema")[2]
    )
    assert "IsNotNull(metered_amount)" in readings_scan


def test_review_shuffles_only_aggregates_and_stays_in_jvm(spark, messy_dir, plan_of):
    plan = plan_of(reports.weekly_review(spark, messy_dir))
    nodes = plan.splitlines()
    shuffle_inputs = [
        child for node, child in zip(nodes, nodes[1:]) if "- Exchange" in node
    ]
    assert shuffle_inputs and all("Aggregate" in child for child in shuffle_inputs)
    assert not _find_plan_nodes(
        plan, "Python|Cartesian|NestedLoop|Exchange SinglePartition"
    )


def test_error_rates_do_not_shuffle_error_messages(spark, messy_dir, plan_of):
    plan = plan_of(jobs.weekly_error_rates(spark, messy_dir))
    assert _find_plan_nodes(plan, r"min_by\(is_error#") and not _find_plan_nodes(
        plan, r"min_by\(error#"
    )


def test_top_n_limit_is_applied_before_shuffle(spark, messy_dir, plan_of):
    plan = plan_of(accounts.weekly_change_drivers(spark, messy_dir))
    assert _find_plan_nodes(plan, "WindowGroupLimit.*Partial")


def test_date_filter_prunes_event_partitions(spark, warehouse, plan_of):
    daily_counts = {
        "2024-02-09": 1,
        "2024-02-10": 1,
        "2024-03-05": 20,
        "2024-03-06": 20,
    }
    events = [
        event(day, job=None)
        for day, count in daily_counts.items()
        for _ in range(count)
    ]
    load_clean_events(raw_events(spark, *events), warehouse.clean_events)
    filtered_df = filter_by_date_range(
        warehouse.clean_events.read(), date(2024, 2, 10), date(2024, 3, 5)
    )
    assert re.search(
        r"PartitionFilters: [^]]*>= 20240210[^]]*<= 20240305", plan_of(filtered_df)
    )
    assert dict(filtered_df.groupBy("folder_day").count().collect()) == {
        20240200: 1,
        20240305: 20,
    }


@pytest.mark.parametrize("copies, shuffles", [(2, 1), (600, 2)])
def test_load_shuffles_once_unless_input_is_heavily_duplicated(
    spark, warehouse, plan_of, monkeypatch, copies, shuffles
):
    appended_dfs = []
    monkeypatch.setattr(
        Table, "append", lambda _table, df, _label: appended_dfs.append(df)
    )
    events = [event(f"2024-01-08 09:00:00.{millis:03}") for millis in range(300)]
    load_clean_events(
        raw_events(spark, *events, *events[:1] * copies), warehouse.clean_events
    )
    plan = plan_of(*appended_dfs)
    assert len(_find_plan_nodes(plan, "- Exchange")) == shuffles
    assert ("partial_min_by" in plan.rpartition("- Exchange")[2]) == (shuffles == 2)
    assert collect_values(*appended_dfs, "raw_event_id") == list(range(1, 301))


@pytest.mark.parametrize("row_count, tasks", [(1000, 8), (50_000_000, 51)])
def test_insert_partition_count_scales_with_row_count(spark, plan_of, row_count, tasks):
    df = raw_events(spark, event("2024-01-08"))
    keys = ["job_id"]
    plan = plan_of(
        first_per_absent_key(df, keys, ["raw_event_id"], df, keys, row_count)
    )
    (shuffle,) = _find_plan_nodes(plan, "- Exchange")
    assert f", {tasks})" in shuffle
