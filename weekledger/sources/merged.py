"""Incremental aggregate tables that loads append to without reading existing data."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame

from weekledger.sources.table import Table

COMPACT_AFTER = 32


class MergedTable(ABC):
    """A merge-on-read aggregate table. The merge must be associative and commutative.

    Each load appends partial aggregates, so its cost depends on batch size rather than table size.
    Partial aggregates are merged on read and compacted every `compact_after` loads.
    """

    def __init__(self, table: Table, compact_after: int = COMPACT_AFTER):
        self.table = table
        self.compact_after = compact_after

    @abstractmethod
    def parts(self, batch_df: DataFrame) -> DataFrame:
        """Convert a batch of new rows to partial aggregates matching the table schema."""

    @abstractmethod
    def merge(self, partial_aggregates: DataFrame) -> DataFrame:
        """Merge partial aggregates into one row per key."""

    def present(self, merged_df: DataFrame) -> DataFrame:
        """Convert merged aggregates to the output returned by `read`."""
        return merged_df

    def update(self, batch_df: DataFrame, batch_label: str) -> None:
        """Aggregate and append a batch, skipping it if it has already been loaded."""
        if not self.table.has(batch_label):
            self._append(self.merge(self.parts(batch_df)), batch_label)

    def read(self) -> DataFrame:
        """Return the aggregate as of the last completed load."""
        return self.present(self._merged())

    def _merged(self) -> DataFrame:
        stored_df = self.table.read()
        return stored_df if self.table.load_count() <= 1 else self.merge(stored_df)

    def _append(self, merged_df: DataFrame, batch_label: str) -> None:
        if self.table.load_count() >= self.compact_after:
            self.table.compact(self._gathered(self._merged()))
        self.table.append(self._gathered(merged_df), batch_label)

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance by the table's partition columns to avoid writing many small files."""
        partition_columns = self.table.partition_by
        return df.hint("rebalance", *partition_columns) if partition_columns else df
