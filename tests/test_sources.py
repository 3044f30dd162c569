"""Test table storage, scratch space, input formats and text file ingestion."""

import gzip
import os
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.building import parse_timestamp
from tests.comparing import assert_same_rows, collect_rows, collect_values
from weekledger.sources import scratch
from weekledger.sources.exports import EXPORT_FORMATS, export
from weekledger.sources.inputs import read_input
from weekledger.sources.table import ConcurrentLoadError, Table, progress_label
from weekledger.sources.text_files import ingest_new_files
from weekledger.warehouse.feeds import EVENT_FEED


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "odd [name]"), StructType.fromDDL("id bigint"))


def test_table_is_empty_before_first_load(table):
    assert table.read().dtypes == [("id", "bigint")]
    assert table.read().count() == table.version() == 0
    assert table.superseded_folders() == []


def test_appends_accumulate_until_replace(spark, table):
    table.append(spark.range(2))
    table.append(spark.range(2, 3))
    table.replace(table.read().withColumn("id", F.col("id") * 10))
    table.append(spark.range(7, 8))
    assert collect_values(table.read(), "id") == [0, 7, 10, 20]
    assert collect_values(table.read(version=2), "id") == [0, 1, 2]
    assert collect_values(table.added_since(1), "id") == [2, 7]
    assert len(table.superseded_folders()) == 2


def test_labelled_load_is_idempotent(spark, table):
    for _ in range(2):
        table.append(spark.range(1), "first")
    assert table.read().count() == 1
    with pytest.raises(ValueError, match="label"):
        table.append(spark.range(1), "../elsewhere")


def test_compaction_preserves_load_progress(spark, table):
    table.append(spark.range(1), progress_label(events=3, readings=-1))
    table.append(spark.range(1), progress_label(events=5))
    table.compact(table.read())
    assert [table.progress(name) for name in ("events", "readings", "other")] == [
        5,
        -1,
        None,
    ]
    assert (table.load_count(), table.read().count()) == (1, 2)


def test_failed_load_leaves_table_unchanged(spark, table):
    table.append(spark.range(2))
    failing_expr = F.when(F.col("id") == 3, F.raise_error("disk full")).otherwise(
        F.col("id")
    )
    with pytest.raises(PySparkException, match="disk full"):
        table.replace(spark.range(4).withColumn("id", failing_expr), "second")
    assert collect_values(table.read(), "id") == [0, 1]
    table.replace(spark.range(3), "second")
    assert collect_values(table.read(), "id") == [0, 1, 2]


def test_concurrent_loads_raise_on_read_instead_of_duplicating_rows(
    spark, table, monkeypatch
):
    table.append(spark.range(1))
    monkeypatch.setattr(Table, "version", lambda _: 0)
    table.append(spark.range(1))
    with pytest.raises(ConcurrentLoadError):
        table.read()


def test_results_return_latest_successful_publications(spark, warehouse):
    for row_count in (3, 0):
        warehouse.publish("report", spark.range(row_count))
    for name in ("report", "never_finished"):
        with pytest.raises(PySparkException, match="disk full"):
            warehouse.publish(
                name, spark.range(1).where(F.raise_error("disk full").isNull())
            )
    assert {name: df.count() for name, df in warehouse.results().items()} == {
        "report": 0
    }


def test_scratch_scope_removes_only_its_own_tables(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_df = scratch.materialize(spark.range(3))
    existing_paths = set(checkpoint_dir.iterdir())
    with scratch.scratch_scope(spark):
        assert scratch.materialize(outer_df).count() == 3
        assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1
    assert set(checkpoint_dir.iterdir()) == existing_paths


def test_cluster_requires_shared_folder_setting():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=scratch.SHARED_FOLDER_SETTING):
        scratch.shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


@pytest.mark.parametrize("kind", EXPORT_FORMATS)
def test_export_round_trip_preserves_rows(spark, messy_dir, tmp_path, kind):
    raw_df = read_input(spark, messy_dir, "raw_agent_events")
    export(raw_df, str(tmp_path / f"raw_agent_events.{kind}"), kind, nullValue=r"\N")
    assert_same_rows(read_input(spark, str(tmp_path), "raw_agent_events"), raw_df)


def test_csv_input_distinguishes_nulls_from_empty_strings(spark, tmp_path):
    Path(tmp_path, "raw_agent_loc.csv").write_text(
        "raw_loc_id,job_id,agent_id,agent_type,metered_amount,"
        "event_timestamp,ingested_at,source_file\n"
        '1,\\N,""," Two\n""lines"" ",5,2024-01-02 03:04:05.000006,\\N,a\\b\n'
    )
    assert collect_rows(read_input(spark, str(tmp_path), "raw_agent_loc")) == [
        (
            1,
            None,
            "",
            ' Two\n"lines" ',
            5,
            parse_timestamp("2024-01-02 03:04:05.000006"),
            None,
            "a\\b",
        )
    ]


def test_missing_input_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="raw_agent_loc"):
        read_input(spark, str(tmp_path), "raw_agent_loc")


def _write_source_file(path: Path, lines: list[str], second: int) -> None:
    path.write_text("\n".join(lines))
    os.utime(path, (second, second))


def test_ingested_files_are_not_reopened(warehouse):
    input_dir = Path(warehouse.input_dir)
    lines_table = warehouse.collected_lines(EVENT_FEED)
    for content in (gzip.compress(b"old"), b"no longer readable"):
        (input_dir / "a.gz").write_bytes(content)
        os.utime(input_dir / "a.gz", (10, 10))
        ingest_new_files(str(input_dir), lines_table)
        _write_source_file(input_dir / "b.txt", ["new"], second=20)
    assert collect_values(lines_table.read(), "line", "line_id") == ["old", "new"]


def test_lines_are_ingested_and_numbered_once_per_file_version(
    warehouse, configure, as_if_large
):
    configure({"spark.sql.files.maxPartitionBytes": 200})
    input_dir = Path(warehouse.input_dir)
    lines_table = warehouse.collected_lines(EVENT_FEED)
    long_file_lines = [f"line {line_no}" for line_no in range(1, 101)]
    _write_source_file(input_dir / "b.txt", long_file_lines, second=10)
    _write_source_file(input_dir / "a.txt", ["one", "", "three"], second=20)
    ingest_new_files(str(input_dir), lines_table)
    ingest_new_files(str(input_dir), lines_table)
    _write_source_file(input_dir / "a.txt", ["again"], second=30)
    ingest_new_files(str(input_dir), lines_table)

    lines_df = lines_table.read()
    assert collect_values(lines_df, "line", "line_id") == [
        *long_file_lines,
        "one",
        "",
        "three",
        "again",
    ]
    assert collect_values(lines_df, "line_no", "line_id") == [
        *range(1, 101),
        1,
        2,
        3,
        1,
    ]
    assert collect_values(lines_df, "arrived_at")[-1] == parse_timestamp(
        "1970-01-01 00:00:30"
    )
