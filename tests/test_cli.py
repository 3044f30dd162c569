"""Test the CLI end to end on a small dataset."""

import json
from pathlib import Path

import pytest

from tests.building import event, raw_events, raw_loc, reading, write_inputs
from weekledger.cli import main
from weekledger.plans import all_plans

EVENTS = [event("2024-01-08", "started"), event("2024-01-09", "completed")]
READINGS = [reading("2024-01-09", 1500)]


@pytest.fixture
def run(spark, tmp_path_factory):
    """Provide a function that runs a command as of 2024-01-14 and returns its output rows."""

    def run_command(*args: str) -> list[dict]:
        output_dir = tmp_path_factory.mktemp("command") / "result"
        main(
            [
                *args,
                "--as-of",
                "2024-01-14",
                "--output",
                str(output_dir),
                "--format",
                "json",
            ]
        )
        texts = (
            part_file.read_text() for part_file in sorted(output_dir.glob("part-*"))
        )
        return [json.loads(line) for text in texts for line in text.splitlines()]

    return run_command


def test_list_shows_every_plan_with_description(capsys):
    main(["list"])
    entries = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _description in entries] == list(all_plans())


def test_missing_warehouse_raises_file_not_found(run, warehouse):
    with pytest.raises(FileNotFoundError, match="warehouse"):
        run(
            "run",
            "weekly_review",
            "--input",
            warehouse.input_dir,
            "--warehouse",
            warehouse.folder,
        )


def test_plan_runs_directly_on_input_folder(run, tmp_path):
    folder = write_inputs(tmp_path, raw_agent_events=EVENTS, raw_agent_loc=READINGS)
    (week_row,) = run("run", "weekly_facts", "--input", folder)
    assert list(week_row.values()) == [202401, 2024, 1, 1, 1, 3000, 100]


def test_plans_and_sql_run_against_refreshed_warehouse(run, warehouse):
    write_inputs(warehouse.input_dir, raw_agent_events=EVENTS, raw_agent_loc=READINGS)
    path_args = ("--input", warehouse.input_dir, "--warehouse", warehouse.folder)
    assert len(run("refresh", *path_args)) == 4
    assert len(run("compact", *path_args)) == 1
    assert [job["events"] for job in run("run", "job_summary", *path_args)] == [2]
    query = "SELECT DISTINCT week_id FROM agent_events_clean JOIN dim_calendar USING (date_key)"
    assert run("sql", query, *path_args) == [{"week_id": 202401}]
    assert run("sql", "SELECT max(t1w) AS lines FROM weekly_review", *path_args) == [
        {"lines": 3.0}
    ]


def test_archive_removes_rows_from_raw_table(run, warehouse):
    old_events = [row | {"ingested_at": row["event_timestamp"]} for row in EVENTS]
    write_inputs(warehouse.input_dir, raw_agent_events=old_events)
    Path(warehouse.folder).mkdir()
    path_args = ("--input", warehouse.input_dir, "--warehouse", warehouse.folder)
    (month_row,) = run("archive", "--before", "2024-01-09", *path_args)
    assert (month_row["archived_rows"], month_row["recent_rows"]) == (1, 1)
    assert run(
        "sql", "SELECT raw_event_id AS id FROM raw_agent_events", *path_args
    ) == [{"id": 2}]


def test_stream_processes_backlog_and_writes_report(spark, run, warehouse):
    events_dir, loc_dir = (
        str(Path(warehouse.input_dir, name)) for name in ("new_events", "new_loc")
    )
    raw_events(spark, *EVENTS).write.parquet(events_dir)
    raw_loc(spark, *READINGS).write.parquet(loc_dir)
    (week_row,) = run(
        "stream",
        "--events",
        events_dir,
        "--loc",
        loc_dir,
        "--warehouse",
        warehouse.folder,
    )
    assert week_row["loc_transformed"] == 3000
