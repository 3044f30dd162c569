"""Checks of database-style constraints on the input tables, which plain files cannot enforce."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekledger.sources.inputs import STORED_LOC_TABLE
from weekledger.sources.schemas import COLUMN_WIDTHS
from weekledger.warehouse.feeds import EVENT_FEED, LOC_FEED
from weekledger.warehouse.metering import METER_KEY


class Constraints(NamedTuple):
    """A table's unique key and non-nullable columns."""

    table_name: str
    key: Sequence[str]
    required: Sequence[str]


RAW_EVENTS, RAW_LOC = (
    Constraints(feed.raw_table, [feed.raw_id], [feed.raw_id, "event_timestamp"])
    for feed in (EVENT_FEED, LOC_FEED)
)
STORED_LOC_CONSTRAINTS = Constraints(
    STORED_LOC_TABLE, METER_KEY, ["metered_amount", "event_date", "date_key"]
)


def count_violations(df: DataFrame, constraints: Constraints) -> DataFrame:
    """Count violating rows per rule (`unique`, `not_null` or `width`) and the columns it covers.

    For each duplicated key, all rows but one count as violations. Keys containing a null are
    excluded from the uniqueness check.
    """
    key_columns = constraints.key
    width_columns = [name for name in df.columns if name in COLUMN_WIDTHS]
    violation_conditions = {
        ("not_null", name): F.col(name).isNull() for name in constraints.required
    }
    violation_conditions |= {
        ("width", name): F.length(name) > COLUMN_WIDTHS[name] for name in width_columns
    }
    count_exprs = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.lit(name).alias("column_names"),
            F.count_if(is_violated).alias("violations"),
        )
        for (rule, name), is_violated in violation_conditions.items()
    ]
    row_violations = df.agg(F.array(*count_exprs).alias("tallies")).select(
        F.inline("tallies")
    )
    duplicate_count = F.coalesce(F.sum(F.col("count") - 1), F.lit(0))
    key_violations = (
        df.dropna(subset=list(key_columns))
        .groupBy(*key_columns)
        .count()
        .agg(F.lit("unique"), F.lit(", ".join(key_columns)), duplicate_count)
    )
    return row_violations.union(key_violations).select(
        F.lit(constraints.table_name).alias("table_name"), "*"
    )
