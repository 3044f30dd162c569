"""Test the end-to-end refresh from landed files to the review, and plans that read its tables."""

import json
from datetime import date
from pathlib import Path

import pytest

from tests.building import line, write_inputs
from tests.comparing import assert_same_rows, collect_rows, run_sql
from tests.interrupting import Interrupted, interrupt_write
from weekledger import ReportPeriod, Warehouse, refresh_warehouse
from weekledger.plans import all_plans
from weekledger.plans.inputs import DEFAULT_PERIOD
from weekledger.warehouse.feeds import EVENT_FEED, FEEDS


def _stored_tables(warehouse: Warehouse) -> list:
    landing_tables = [
        *map(warehouse.landed_rows, FEEDS),
        *map(warehouse.quarantine, FEEDS),
    ]
    meter_tables = [warehouse.meters.table, warehouse.meters.adopted]
    return [*landing_tables, warehouse.clean_events, *meter_tables, warehouse.calendar]


@pytest.fixture(scope="module")
def refreshed(spark, messy_dir, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("refreshed")), messy_dir)
    refresh_warehouse(spark, messy_dir, warehouse.folder, DEFAULT_PERIOD)
    return warehouse


@pytest.mark.parametrize(
    "stops",
    [
        (
            "raw_agent_events",
            "quarantined_events",
            "agent_events_clean",
            "weekly_review",
        ),
        ("raw_agent_loc", "quarantined_loc", "stored_agent_loc", "agent_loc"),
        ("dim_calendar", "live_week_members", "live_job_weeks", "live_weekly_facts"),
    ],
)
def test_restart_after_interruption_at_any_stage_produces_same_tables(
    spark, refreshed, messy_dir, tmp_path, stops
):
    for table_name in stops:
        with pytest.raises(Interrupted), interrupt_write(table_name):
            refresh_warehouse(spark, messy_dir, str(tmp_path), DEFAULT_PERIOD)
    report_df = refresh_warehouse(spark, messy_dir, str(tmp_path), DEFAULT_PERIOD)
    assert_same_rows(report_df, run_sql("warehouse_refresh", messy_dir))
    restarted = Warehouse(spark, str(tmp_path))
    for table, expected_table in zip(
        _stored_tables(restarted), _stored_tables(refreshed)
    ):
        assert_same_rows(table.read(), expected_table.read())


def test_refresh_without_new_data_loads_nothing(spark, refreshed):
    versions = [table.version() for table in _stored_tables(refreshed)]
    refresh_warehouse(spark, refreshed.input_dir, refreshed.folder, DEFAULT_PERIOD)
    assert [table.version() for table in _stored_tables(refreshed)] == versions


def test_refresh_ingests_new_text_files_incrementally(spark, warehouse):
    def write_input_file(path: str, *lines: str) -> None:
        Path(warehouse.input_dir, path).parent.mkdir(exist_ok=True)
        Path(warehouse.input_dir, path).write_text("\n".join(lines))

    def build_start_event(job_id: str) -> str:
        fields = {"job_id": job_id, "agent_id": "g1", "job_event_name": "started"}
        return json.dumps(fields | {"event_timestamp": "2024-01-08 09:00:00"})

    def refresh() -> dict[str, float]:
        period = ReportPeriod(date(2024, 1, 14))
        report_df = refresh_warehouse(
            spark, warehouse.input_dir, warehouse.folder, period
        )
        return dict(collect_rows(report_df.where("t1w > 0"), "metric_type", "t1w"))

    assert refresh() == {}
    write_input_file("events/1.jsonl", build_start_event("j1"))
    write_input_file(
        "loc/1.csv", "header", "j1,g1,Transfomration,1500,2024-01-08 09:30:00"
    )
    assert refresh() == {"job_started": 1, "loc": 1.5}
    write_input_file("events/2.jsonl", build_start_event("j1"), build_start_event("j2"))
    write_input_file(
        "loc/2.csv", "header", "j1,g1,transformation,2500,2024-01-08 09:30:00"
    )
    assert refresh() == {"job_started": 2, "loc": 2.5}
    assert warehouse.raw_rows(EVENT_FEED).count() == 3


def test_rejects_feed_supplied_as_both_files_and_table(spark, warehouse):
    write_inputs(warehouse.input_dir, landed_event_lines=[line("{}")])
    Path(warehouse.input_dir, "events").mkdir()
    with pytest.raises(ValueError, match="collide"):
        refresh_warehouse(spark, warehouse.input_dir, warehouse.folder)


def test_missing_input_dir_raises_and_publishes_nothing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        refresh_warehouse(spark, str(tmp_path / "absent"), str(tmp_path / "warehouse"))
    assert not list(tmp_path.iterdir())


def test_warehouse_reports_read_only_stored_tables(spark, refreshed, messy_dir):
    report_df = all_plans()["weekly_review"](spark, refreshed)
    assert all(refreshed.folder in path for path in report_df.inputFiles())
    assert_same_rows(report_df, run_sql("warehouse_refresh", messy_dir))
