"""Helpers for comparing results with DuckDB and with each other, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from weekledger.plans.sql import statement
from weekledger.sources.inputs import INPUT_SCHEMAS


def run_sql(name: str, data_dir: str) -> pa.Table:
    """Run the library's named SQL statement in DuckDB, with the tables in `data_dir` as views."""
    with duckdb.connect() as conn:
        for table_name in INPUT_SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            if path.exists():
                conn.read_parquet(str(path)).create_view(table_name)
        return conn.sql(statement(name)).to_arrow_table()


def sql_rows(name: str, data_dir: str) -> list[tuple]:
    """Run the named SQL statement and return its rows as tuples."""
    return _to_tuples(run_sql(name, data_dir))


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return _to_tuples(
        table.sort_by([(field.name, "ascending") for field in sort_fields])
    )


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-13)
    return one == other


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual_table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    expected_table = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert [(f.name, f.type) for f in actual_table.schema] == [
        (f.name, f.type) for f in expected_table.schema
    ]
    assert actual_table.num_rows == expected_table.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual_table), _sorted_rows(expected_table)
    ):
        assert actual_row == expected_row or all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as tuples, sorted ascending with nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_values(df: DataFrame, column: str, *order_by: str) -> list:
    """Collect one column's values, sorted by any `order_by` columns and then by value."""
    return [row[-1] for row in collect_rows(df, *order_by, column)]
