"""Audits of raw string values, how cleaning changes them and which issues it misses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekledger.functions import vocabulary
from weekledger.functions.dates import week_start
from weekledger.operators.spelling import suggest_corrections
from weekledger.reports.facts import count_jobs_where
from weekledger.sources.schemas import ID_FORMATS, COLUMN_WIDTHS
from weekledger.warehouse.feeds import EVENT_FEED, validate_lines

# Maps Spark type names to JSON type names. All unlisted types are numbers.
_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "OBJECT": "object",
    "ARRAY": "array",
}

_CLEANERS = {
    "job_status": vocabulary.standard_status,
    "agent_type": vocabulary.standard_agent_type,
    "job_event_name": vocabulary.fold,
}


def _switch_on_column_name(exprs_by_column: dict[str, Column]) -> Column:
    """Select the expression matching the row's `column_name`, or null if there is none."""
    return F.coalesce(
        *[
            F.when(F.col("column_name") == name, expr)
            for name, expr in exprs_by_column.items()
        ]
    )


def profile_columns(raw_df: DataFrame, table_name: str) -> DataFrame:
    """Count nulls, blanks, distinct values, and width and format violations per string column.

    The table is scanned once, and each distinct value is validated only once.
    """
    string_columns = [name for name, dtype in raw_df.dtypes if dtype == "string"]
    value = F.col("value")
    counts = (
        raw_df.unpivot([], string_columns, "column_name", "value")
        .groupBy("column_name", value)
        .count()
    )
    # Add a zero-count row per column so that an empty table still produces a profile.
    placeholders = raw_df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(string_columns)).alias("column_name"), F.lit(0).alias("count")
    )
    max_width = _switch_on_column_name(
        {name: F.lit(limit) for name, limit in COLUMN_WIDTHS.items()}
    )
    is_malformed = _switch_on_column_name(
        {name: ~value.rlike(pattern) for name, pattern in ID_FORMATS.items()}
    )
    has_format = F.col("column_name").isin(*ID_FORMATS)

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy(F.lit(table_name).alias("table_name"), "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            count_rows_where(value.isNull()).alias("nulls"),
            count_rows_where(F.trim(value) == "").alias("blanks"),
            F.count(value).alias("distinct_values"),
            F.max(F.length(value)).alias("max_length"),
            count_rows_where(F.length(value) > max_width).alias("too_long"),
            F.when(has_format, count_rows_where(is_malformed)).alias("bad_format"),
        )
    )


def detect_schema_drift(event_lines: DataFrame) -> DataFrame:
    """List each field and JSON type in well-formed lines, with its first and last arrival time.

    Ingestion silently ignores undeclared fields and reads numbers as strings, so upstream schema
    changes are only visible here.
    """
    spark_type = F.substring_index(
        F.coalesce(F.schema_of_variant("value"), F.lit("VOID")), "<", 1
    )
    return (
        validate_lines(event_lines, EVENT_FEED)
        .where(~F.col("reject_reason").eqNullSafe("malformed"))
        .select("arrived_at", F.explode(F.from_json("line", "map<string, variant>")))
        .groupBy(
            F.col("key").alias("field"),
            F.coalesce(
                vocabulary.look_up(spark_type, _JSON_TYPES), F.lit("number")
            ).alias("type"),
        )
        .agg(
            F.count("*").alias("occurrences"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
        .withColumn("is_declared", F.col("field").isin(EVENT_FEED.fields))
    )


def list_spelling_variants(raw_events: DataFrame, raw_loc: DataFrame) -> DataFrame:
    """List every raw spelling of a status, agent type or event name, with its cleaned value."""

    def unpivot_values(raw_df: DataFrame, columns: list[str]) -> DataFrame:
        return raw_df.unpivot("event_timestamp", columns, "column_name", "raw_value")

    clean_value = _switch_on_column_name(
        {name: clean("raw_value") for name, clean in _CLEANERS.items()}
    )
    return (
        unpivot_values(raw_events, list(_CLEANERS))
        .unionByName(unpivot_values(raw_loc, ["agent_type"]))
        .where(F.col("raw_value").isNotNull())
        .groupBy("column_name", "raw_value")
        .agg(
            clean_value.alias("clean_value"),
            F.count("*").alias("raw_rows"),
            F.min("event_timestamp").alias("first_seen"),
            F.max("event_timestamp").alias("last_seen"),
        )
    )


def find_agent_type_typos(raw_events: DataFrame, raw_loc: DataFrame) -> DataFrame:
    """Find normalised agent types within edit distance 2 of a more frequent one."""
    counts = (
        raw_events.select("agent_type")
        .unionByName(raw_loc.select("agent_type"))
        .groupBy(vocabulary.fold("agent_type").alias("word"))
        .count()
        .where(F.col("word") != "")
    )
    return suggest_corrections(counts).select(
        F.col("word").alias("agent_type"),
        "suggestion",
        "distance",
        F.col("count").alias("raw_rows"),
        F.col("suggestion_count").alias("suggestion_rows"),
        F.col("word").isin(*vocabulary.AGENT_TYPE_TYPOS).alias("already_fixed"),
    )


def measure_padding_undercount(events: DataFrame) -> DataFrame:
    """Count weekly started and completed jobs, both as reported and with event names trimmed."""
    has_start_name = F.col("job_event_name").isin(*vocabulary.START_NAMES)
    has_completion_name = F.col("job_event_name").isin(*vocabulary.COMPLETION_NAMES)
    is_flagged = F.col("is_job_start") | F.col("is_job_complete")
    return events.groupBy(week_start("event_date").alias("week_start")).agg(
        count_jobs_where("is_job_start").alias("jobs_started"),
        count_jobs_where(has_start_name).alias("jobs_started_trimmed"),
        count_jobs_where("is_job_complete").alias("jobs_completed"),
        count_jobs_where(has_completion_name).alias("jobs_completed_trimmed"),
        F.count_if((has_start_name | has_completion_name) & ~is_flagged).alias(
            "padded_events"
        ),
    )
