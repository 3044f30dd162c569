"""Builders for small input tables. All IDs, paths and messages in the tests are synthetic."""

from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from weekledger.sources import schemas
from weekledger.sources.inputs import INPUT_SCHEMAS
from weekledger.warehouse.events import clean_events
from weekledger.warehouse.metering import latest_readings

LONG_MAX = 2**63 - 1


def parse_timestamp(value: str | datetime | None) -> datetime | None:
    """Parse an ISO date or timestamp string. Return other values unchanged."""
    return datetime.fromisoformat(value) if isinstance(value, str) else value


def event(
    event_time, name="progress", job="j1", account="a1", ingested=None, **columns
) -> dict:
    """Build a raw event record. Its ID defaults to its 1-based position in the table."""
    return {
        "account_id": account,
        "job_id": job,
        "agent_id": "g1",
        "job_status": "running",
        "agent_type": "transformation",
        "event_timestamp": parse_timestamp(event_time),
        "job_event_name": name,
        "ingested_at": parse_timestamp(ingested),
        **columns,
    }


def reading(event_time, amount, job="j1", ingested=None, **columns) -> dict:
    """Build a raw meter reading. Its ID defaults to its 1-based position in the table."""
    return {
        "job_id": job,
        "agent_id": "g1",
        "agent_type": "transformation",
        "metered_amount": amount,
        "event_timestamp": parse_timestamp(event_time),
        "ingested_at": parse_timestamp(ingested),
        **columns,
    }


def line(text, **columns) -> dict:
    """Build a record for a non-header line of a landed file."""
    defaults = {
        "source_file": "one.txt",
        "line_no": 2,
        "arrived_at": parse_timestamp("2026-01-05 10:00"),
    }
    return {**defaults, "line": text, **columns}


def _to_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    rows_with_ids = [
        {schema.names[0]: row_id, **row} for row_id, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(rows_with_ids, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from dicts keyed by column name or tuples in schema order."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(_to_arrow_table(records, schema), schema)


def raw_events(spark: SparkSession, *rows: dict) -> DataFrame:
    return create_df(spark, schemas.RAW_EVENTS, rows)


def raw_loc(spark: SparkSession, *rows: dict) -> DataFrame:
    return create_df(spark, schemas.RAW_LOC, rows)


def create_landed_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return create_df(spark, schemas.LANDED_LINES, rows)


def create_clean_events_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return clean_events(raw_events(spark, *rows))


def create_latest_readings_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return latest_readings(raw_loc(spark, *rows))


def write_inputs(input_dir: Path | str, **tables: Iterable[dict]) -> str:
    """Write the given tables to `input_dir` as Parquet and return the directory path."""
    for name, rows in tables.items():
        pq.write_table(
            _to_arrow_table(rows, INPUT_SCHEMAS[name]),
            Path(input_dir, f"{name}.parquet"),
        )
    return str(input_dir)
