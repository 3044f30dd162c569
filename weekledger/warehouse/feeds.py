"""Definitions, parsers and validation rules for the two input feeds."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from weekledger.functions.logic import any_of, first_true_name
from weekledger.sources import schemas

# In order of precedence: a line gets the first reason that applies.
REJECT_REASONS = ("malformed", "bad_timestamp", "bad_amount", "too_long")

_TIMESTAMP_FORMAT = r"\A(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?\z"
_AMOUNT_FORMAT = r"\A-?\d+\z"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_DOUBLED_QUOTES_CSV = {"escape": '"'}
_CSV_FIELD = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'


def _build_string_schema(fields: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in fields])


def _parse_json(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add a `record` struct of string fields, null unless the line is exactly one JSON object.

    Spark ignores trailing content after the first object. To detect it, the line is wrapped in an
    array ending in a sentinel (the line's hash), which is second only if nothing comes in between.
    """
    sentinel = F.xxhash64("line").cast("string")
    json_array = F.concat(
        F.lit("["), "line", F.lit(',{"_seal":"'), sentinel, F.lit('"}]')
    )
    parsed = F.from_json(
        json_array, ArrayType(_build_string_schema([*fields, "_seal"])), _STRICT_JSON
    )
    record = F.when(F.get("parsed", 1)["_seal"] == sentinel, F.get("parsed", 0))
    return _with_parsed(lines, parsed).withColumn("record", record)


def _parse_csv(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add a `record` struct of string fields, null unless the line has the expected field count.

    The count is checked first because Spark's CSV parser fails on lines with too many fields.
    """
    is_well_formed = F.col("line").rlike(rf"\A{','.join([_CSV_FIELD] * len(fields))}\z")
    parsed = F.from_csv(
        "line", _build_string_schema(fields).toDDL(), _DOUBLED_QUOTES_CSV
    )
    return _with_parsed(lines, F.when(is_well_formed, parsed)).withColumnRenamed(
        "parsed", "record"
    )


def _with_parsed(lines: DataFrame, parsed: Column) -> DataFrame:
    # Explode blocks predicate pushdown, which would re-parse the line for each field a filter tests.
    return lines.withColumn("parsed", F.explode_outer(F.array(parsed)))


@dataclass(frozen=True)
class Feed:
    """An input feed's file format and target raw table."""

    name: str
    lines_table: str
    raw_table: str
    raw_schema: StructType
    raw_id: str
    parse: Callable[[DataFrame, Sequence[str]], DataFrame]
    has_header: bool

    @property
    def fields(self) -> list[str]:
        """The raw table columns parsed from each line, in CSV column order."""
        metadata_cols = (self.raw_id, "ingested_at", "source_file")
        return [name for name in self.raw_schema.names if name not in metadata_cols]

    def is_header(self) -> Column:
        """Return whether a landed line is a header row."""
        return F.lit(self.has_header) & (F.col("line_no") == 1)


EVENT_FEED = Feed(
    name="events",
    lines_table="landed_event_lines",
    raw_table="raw_agent_events",
    raw_schema=schemas.RAW_EVENTS,
    raw_id="raw_event_id",
    parse=_parse_json,
    has_header=False,
)
LOC_FEED = Feed(
    name="loc",
    lines_table="landed_loc_lines",
    raw_table="raw_agent_loc",
    raw_schema=schemas.RAW_LOC,
    raw_id="raw_loc_id",
    parse=_parse_csv,
    has_header=True,
)
FEEDS = (EVENT_FEED, LOC_FEED)


def validate_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse and validate landed lines, skipping headers.

    Adds the feed's typed fields, `ingested_at` and `reject_reason` to the input columns.
    All feed fields are null for rejected lines; invalid lines never fail the job.
    """
    record = F.col("record")
    typed = feed.parse(lines.where(~feed.is_header()), feed.fields).withColumns(
        {name: _parse_field(name, record[name]) for name in feed.fields}
    )
    validated = typed.withColumn("reject_reason", _reject_reason(feed))
    return validated.select(
        *lines.columns,
        *[F.when(is_accepted(), F.col(name)).alias(name) for name in feed.fields],
        F.col("arrived_at").alias("ingested_at"),
        "reject_reason",
    )


def is_accepted() -> Column:
    """Return whether a line passed all validation rules."""
    return F.col("reject_reason").isNull()


def _parse_field(name: str, text: Column) -> Column:
    """Cast a field to its target type, returning null if its format is invalid."""
    if name == "event_timestamp":
        return F.when(text.rlike(_TIMESTAMP_FORMAT), text.try_cast("timestamp_ntz"))
    if name == "metered_amount":
        return F.when(text.rlike(_AMOUNT_FORMAT), text.try_cast("bigint"))
    return text


def _reject_reason(feed: Feed) -> Column:
    length_limited_cols = [
        name for name in (*feed.fields, "source_file") if name in schemas.COLUMN_WIDTHS
    ]
    conditions = {
        "malformed": F.col("record").isNull(),
        "bad_timestamp": F.col("event_timestamp").isNull(),
        "too_long": any_of(
            F.length(name) > schemas.COLUMN_WIDTHS[name] for name in length_limited_cols
        ),
    }
    if "metered_amount" in feed.fields:
        has_raw_amount = F.col("record.metered_amount").isNotNull()
        conditions["bad_amount"] = has_raw_amount & F.col("metered_amount").isNull()
    return first_true_name(
        {name: conditions[name] for name in REJECT_REASONS if name in conditions}
    )
