"""Ingest text files from a landing folder as numbered lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekledger.operators.keyed import column_max, column_min
from weekledger.operators.ordered import running_count, slice_in_order
from weekledger.operators.salting import salted_join
from weekledger.sources.folders import escape_glob
from weekledger.sources.scratch import scratch_scope
from weekledger.sources.table import Table

_DELIVERY_KEYS = ["arrived_at", "source_file"]
_LINE_ORDER = ["block_start", "place_in_block"]
_MODIFICATION_TIME_COLUMN = "_metadata.file_modification_time"


def ingest_new_files(folder: str, lines_table: Table) -> None:
    """Append the lines of every delivery under `folder` that is not yet in `lines_table`.

    A delivery is identified by path and modification time, so a redelivered file is ingested
    again. Files older than the oldest new delivery aren't opened.
    """
    new_deliveries = _list_deliveries(lines_table.spark, folder).join(
        _read_ingested_deliveries(lines_table), _DELIVERY_KEYS, "left_anti"
    )
    min_modified_micros = column_min(new_deliveries, "modified_micros")
    if min_modified_micros is not None:
        text_df = lines_table.spark.read.text(
            escape_glob(folder), recursiveFileLookup=True
        )
        recent_df = text_df.where(
            F.col(_MODIFICATION_TIME_COLUMN)
            >= F.timestamp_micros(F.lit(min_modified_micros))
        )
        ingest_lines(_with_file_metadata(recent_df), lines_table)


def stream_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the lines of new files under `folder`, as input for `ingest_lines`.

    Spark processes each path only once, so redelivered files require `ingest_new_files`.
    """
    return _with_file_metadata(spark.readStream.text(folder, recursiveFileLookup=True))


def ingest_lines(lines: DataFrame, lines_table: Table) -> None:
    """Number and append the lines of new deliveries. `lines` must hold whole files in read order.

    Line ids continue from the highest stored id in arrival order. Large files are numbered in
    slices.
    """
    indexed_lines = lines.withColumn("place_in_block", F.monotonically_increasing_id())
    new_lines = salted_join(
        indexed_lines,
        _read_ingested_deliveries(lines_table),
        _DELIVERY_KEYS,
        _LINE_ORDER,
        "left_anti",
    )
    with scratch_scope(lines_table.spark):
        lines_table.append(
            _number_lines(
                new_lines, after=column_max(lines_table.read(), "line_id") or 0
            )
        )


def _read_ingested_deliveries(lines_table: Table) -> DataFrame:
    return lines_table.read().where(F.col("line_no") == 1).select(*_DELIVERY_KEYS)


def _delivery_columns() -> list[Column]:
    """Return columns for the source file's path and its modification time in UTC."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return [
        F.col("_metadata.file_path").alias("source_file"),
        F.timestamp_add(
            "MICROSECOND", F.unix_micros(_MODIFICATION_TIME_COLUMN), epoch
        ).alias("arrived_at"),
    ]


def _list_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per non-empty file without opening any files."""
    files = spark.read.load(escape_glob(folder), "binaryFile", recursiveFileLookup=True)
    modified_micros = F.unix_micros(_MODIFICATION_TIME_COLUMN).alias("modified_micros")
    return files.where(F.col("length") > 0).select(
        *_delivery_columns(), modified_micros
    )


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    block_start = F.col("_metadata.file_block_start").alias("block_start")
    return text_df.select(
        *_delivery_columns(), block_start, F.col("value").alias("line")
    )


def _number_lines(lines: DataFrame, after: int) -> DataFrame:
    numbered_lines = (
        slice_in_order(lines, _DELIVERY_KEYS, _LINE_ORDER)
        .scan(line_no=running_count())
        .rows
    )
    global_scan = slice_in_order(numbered_lines, [], [*_DELIVERY_KEYS, "line_no"]).scan(
        position=running_count()
    )
    return global_scan.rows.withColumn("line_id", F.col("position") + after)
