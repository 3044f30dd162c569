"""Export results to files for downstream tools."""

from pyspark.sql import DataFrame

# By default, Spark's text formats drop microseconds, and the CSV writer also trims whitespace.
_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
EXPORT_FORMATS = {
    "parquet": {},
    "orc": {},
    "json": _TIMESTAMP_OPTIONS,
    "csv": {
        **_TIMESTAMP_OPTIONS,
        "header": "true",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


def export(
    df: DataFrame, output_dir: str, file_format: str = "parquet", **options: str
) -> None:
    """Write `df` to `output_dir`, which must not exist yet. `options` are passed to the writer."""
    df.write.options(**EXPORT_FORMATS[file_format] | options).save(
        output_dir, file_format
    )
