"""Numeric helpers for exact sums and ratios rounded to one decimal place.

Metered amounts can reach the 64-bit limit, so they are summed as decimals to avoid overflow.
Ratios are rounded once, from exact values, with ties rounded away from zero.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def to_wide_decimal(column: Column | str) -> Column:
    """Cast an integer column to a decimal wide enough for any sum of 64-bit values."""
    return (F.col(column) if isinstance(column, str) else column).cast("decimal(38,0)")


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two integers to one decimal place, returning null for a null or zero denominator.

    Decimal division rounds its result, which can cause double rounding (0.0499999 to 0.05 to 0.1).
    Truncating the quotient to two decimal places first makes the division exact.
    """
    dividend = to_wide_decimal(numerator) * 100
    divisor = to_wide_decimal(denominator)
    return F.round(
        F.try_divide(dividend - F.try_mod(dividend, divisor), divisor * 100), 1
    )


def percent(part: Column | str, total: Column | str) -> Column:
    """Return `part` as a percentage of `total`, or null if `total` is null or zero."""
    return ratio(to_wide_decimal(part) * 100, to_wide_decimal(total))


def percent_change(value: Column | str, base: Column | str) -> Column:
    """Return the percent change from `base` to `value`, or null if `base` is null or zero."""
    return percent(to_wide_decimal(value) - to_wide_decimal(base), base)


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double for output. Apply only after all arithmetic is done."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: F.col(name).cast("double") for name in decimal_cols})


def isin_integers(column: str, values: Collection[int]) -> Column:
    """Build an `isin` predicate for many integers with one JVM call instead of one per value."""
    in_list = ", ".join(f"{value:d}" for value in sorted(values))
    return F.expr(f"`{column}` IN ({in_list})") if values else F.lit(False)


def map_integers(column: str, mapping: Mapping[int, int]) -> Column:
    """Look up an integer column in `mapping` (null if absent). Earlier entries are found faster."""
    if not mapping:
        return F.lit(None).cast("long")
    entries = ", ".join(f"{key:d}L, {value:d}L" for key, value in mapping.items())
    return F.when(isin_integers(column, mapping), F.expr(f"map({entries})[`{column}`]"))
