"""Fault injection helpers that simulate a job crash at a chosen point."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter


class Interrupted(Exception):
    """Raised to simulate a crash."""


@contextmanager
def interrupt_write(table_name: str, after_it: bool = False) -> Iterator[None]:
    """Raise `Interrupted` before any write to `table_name`, or after it if `after_it` is true."""
    original_parquet = DataFrameWriter.parquet

    def failing_parquet(writer: DataFrameWriter, path: str) -> None:
        is_target = f"/{table_name}/" in path
        if after_it or not is_target:
            original_parquet(writer, path)
        if is_target:
            raise Interrupted(table_name)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", failing_parquet)
        yield
