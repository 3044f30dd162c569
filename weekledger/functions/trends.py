"""Period-over-period, rolling and year-to-date metrics for a gap-free time series."""

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from weekledger.functions.numbers import percent_change, ratio

TRAILING_ROWS = 4


class Trend:
    """Window expressions for a time series with one row per period, partitioned by `keys`.

    Partition size is bounded by the number of calendar periods, so windows stay small regardless
    of the size of the source log.
    """

    def __init__(
        self, order_by: Sequence[str], year: Column | str, keys: Sequence[str] = ()
    ):
        self._series = Window.partitionBy(*keys).orderBy(*order_by)
        self._trailing = self._series.rowsBetween(1 - TRAILING_ROWS, 0)
        self._prior = self._series.rowsBetween(1 - 2 * TRAILING_ROWS, -TRAILING_ROWS)
        year_window = Window.partitionBy(*keys, year).orderBy(*order_by)
        self._year_to_date = year_window.rowsBetween(Window.unboundedPreceding, 0)

    def previous(self, column: str, offset: int = 1) -> Column:
        """Return the value `offset` rows before the current row."""
        return F.lag(column, offset).over(self._series)

    def change(self, column: str) -> Column:
        """Return the percent change from the previous row."""
        return percent_change(column, self.previous(column))

    def trailing_sum(self, column: str) -> Column:
        """Return the rolling sum over the current row and up to three preceding rows."""
        return F.sum(column).over(self._trailing)

    def trailing_change(self, column: str) -> Column:
        """Return the trailing sum's percent change from the prior window of up to four rows."""
        return percent_change(
            self.trailing_sum(column), F.sum(column).over(self._prior)
        )

    def trailing_mean(self, rate_col: str) -> Column:
        """Return the unweighted mean of a one-decimal rate over the four-row trailing window."""
        return _mean_rate(rate_col, self._trailing)

    def year_sum(self, column: str) -> Column:
        """Return the year-to-date sum, including the current row."""
        return F.sum(column).over(self._year_to_date)

    def year_mean(self, rate_col: str) -> Column:
        """Return the unweighted year-to-date mean of a one-decimal rate, including this row."""
        return _mean_rate(rate_col, self._year_to_date)


def _mean_rate(rate_col: str, window: WindowSpec) -> Column:
    return ratio(F.sum(rate_col).over(window) * 10, F.count(rate_col).over(window) * 10)
