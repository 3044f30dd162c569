"""Read tables from the input folder: one file or dataset per table, named `<table>.<format>`."""

from pyspark.sql import DataFrame, SparkSession

from weekledger.sources import schemas
from weekledger.sources.folders import exists, escape_glob

STORED_LOC_TABLE = "stored_agent_loc"

INPUT_SCHEMAS = {
    "raw_agent_events": schemas.RAW_EVENTS,
    "raw_agent_loc": schemas.RAW_LOC,
    STORED_LOC_TABLE: schemas.AGENT_LOC,
    "landed_event_lines": schemas.LANDED_LINES,
    "landed_loc_lines": schemas.LANDED_LINES,
}

# Supported formats in detection order, with their reader options. The CSV options match typical
# database exports: a header, doubled quotes, multiline quoted fields, and \N for null.
INPUT_FORMATS = {
    "parquet": {},
    "orc": {},
    "json": {"mode": "FAILFAST"},
    "csv": {
        "mode": "FAILFAST",
        "header": "true",
        "enforceSchema": "false",
        "escape": '"',
        "multiLine": "true",
        "nullValue": r"\N",
    },
}


def _detect_format(
    spark: SparkSession, input_dir: str | None, table: str
) -> str | None:
    if input_dir is None:
        return None
    available_formats = (
        file_format
        for file_format in INPUT_FORMATS
        if exists(spark, f"{input_dir}/{table}.{file_format}")
    )
    return next(available_formats, None)


def has_input(spark: SparkSession, input_dir: str | None, table: str) -> bool:
    """Return whether `input_dir` is set and contains the table."""
    return _detect_format(spark, input_dir, table) is not None


def read_input(spark: SparkSession, input_dir: str | None, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    file_format = _detect_format(spark, input_dir, table)
    if file_format is None:
        raise FileNotFoundError(f"No table {table} in the input folder {input_dir}")
    reader = spark.read.schema(INPUT_SCHEMAS[table]).options(
        **INPUT_FORMATS[file_format]
    )
    return reader.load(f"{escape_glob(input_dir)}/{table}.{file_format}", file_format)
