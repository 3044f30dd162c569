"""A directory layout for atomic, idempotent loads into plain Parquet tables."""

import logging
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weekledger.operators.keyed import column_max
from weekledger.sources.folders import finished_subfolders, escape_glob

_log = logging.getLogger(__name__)

_LOAD_FOLDER_PATTERN = re.compile(
    r"load=(\d+)\.(append|replace)\.([\w-]*)\.\w+", re.ASCII
)

_listing_cache: ContextVar[dict[str, list[str]] | None] = ContextVar(
    "listed_tables", default=None
)


@contextmanager
def listing_once() -> Iterator[None]:
    """Cache each table's folder listing within the block. Assumes there are no other writers."""
    token = _listing_cache.set({})
    try:
        yield
    finally:
        _listing_cache.reset(token)


class ConcurrentLoadError(RuntimeError):
    """Two concurrent loads wrote the same version. Remove one of their folders and rerun."""


class _Load(NamedTuple):
    number: int
    replaces: bool
    label: str
    folder: str


def _get_active_loads(loads: Sequence[_Load]) -> Sequence[_Load]:
    """Return the loads from the latest replace onward, or all loads if there is no replace."""
    return loads[
        max((index for index, load in enumerate(loads) if load.replaces), default=0) :
    ]


def progress_label(**offsets: int) -> str:
    """Build a load label that records the offset reached in each source; see `Table.progress`."""
    return "_".join(f"{source}_{offset}" for source, offset in offsets.items())


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return (
        spark.range(1)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


@dataclass(frozen=True)
class Table:
    """A versioned, single-writer Parquet table that reads as empty before its first load.

    Each load writes a new subfolder, which is committed once Spark writes its success marker.
    A failed load therefore leaves the table unchanged, and no files are overwritten or deleted.
    An optional label acts as an idempotency key: a load is skipped if its label already exists.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = ()

    def append(self, df: DataFrame, label: str = "") -> None:
        """Append `df` to the table."""
        if not self.has(label):
            self._write(df, "append", label)

    def replace(self, df: DataFrame, label: str = "") -> None:
        """Replace the table's contents with `df`, which may be derived from the table itself."""
        if not self.has(label):
            self._write(df, "replace", label)

    def compact(self, compacted_df: DataFrame) -> None:
        """Rewrite the table as one load, keeping the latest label.

        `compacted_df` must be equivalent to the table's current contents.
        """
        labels = self._labels()
        self._write(compacted_df, "replace", labels[-1] if labels else "")

    def read(self, version: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot as of `version`."""
        loads = [
            load for load in self._loads() if version is None or load.number <= version
        ]
        return self._scan(_get_active_loads(loads)).select(*self.schema.names)

    def added_since(self, version: int) -> DataFrame:
        """Read the rows appended after `version`."""
        if not version:
            return self.read()
        loads = [
            load
            for load in self._loads()
            if load.number > version and not load.replaces
        ]
        return self._scan(loads).select(*self.schema.names)

    def read_with_load_no(self) -> DataFrame:
        """Read the current snapshot with `load_no`, the 1-based number of each row's load."""
        load_no = F.substring_index("load", ".", 1).cast("int").alias("load_no")
        return self._scan(_get_active_loads(self._loads())).select(
            *self.schema.names, load_no
        )

    def newest_loads_first(self) -> Iterator[DataFrame]:
        """Yield one DataFrame per active load, newest first, listing each load's files lazily."""
        return (
            self._scan([load]) for load in reversed(_get_active_loads(self._loads()))
        )

    def version(self) -> int:
        """Return the number of the latest committed load, or 0 if there is none."""
        return max((load.number for load in self._loads()), default=0)

    def load_count(self) -> int:
        """Return the number of loads in the current snapshot."""
        return len(_get_active_loads(self._loads()))

    def has(self, label: str) -> bool:
        """Return whether a load with this label has been committed."""
        return bool(label) and label in self._labels()

    def progress(self, source: str) -> int | None:
        """Return the latest offset recorded for `source` in a progress label, if any."""
        matches = (
            re.search(rf"(?:^|_){source}_(-?\d+)", label)
            for label in self._labels()[::-1]
        )
        return next((int(match[1]) for match in matches if match), None)

    def unseen(self, log_df: DataFrame, id_column: str) -> tuple[DataFrame, str]:
        """Return the log rows above this table's high-water mark, and the label for their load.

        Ids must be monotonically increasing. The label is empty if there are no new rows.
        """
        high_water_mark = self.progress(id_column)
        new_df = (
            log_df
            if high_water_mark is None
            else log_df.where(F.col(id_column) > high_water_mark)
        )
        max_id = column_max(new_df, id_column)
        return new_df, "" if max_id is None else progress_label(**{id_column: max_id})

    def superseded_folders(self) -> list[str]:
        """List folders of replaced loads, which a retention job may delete once no longer read."""
        loads = self._loads()
        return [
            f"{self.path}/{load.folder}"
            for load in loads[: -len(_get_active_loads(loads))]
        ]

    def _folders(self) -> list[str]:
        cache = _listing_cache.get()
        if cache is None:
            return finished_subfolders(self.spark, self.path)
        if self.path not in cache:
            cache[self.path] = finished_subfolders(self.spark, self.path)
        return cache[self.path]

    def _loads(self) -> list[_Load]:
        matches = map(_LOAD_FOLDER_PATTERN.fullmatch, self._folders())
        loads = sorted(
            _Load(int(match[1]), match[2] == "replace", match[3], match[0])
            for match in matches
            if match
        )
        for previous, current in pairwise(loads):
            if previous.number == current.number:
                raise ConcurrentLoadError(
                    f"{self.path}: {previous.folder} and {current.folder}"
                )
        return loads

    def _labels(self) -> list[str]:
        return [load.label for load in self._loads() if load.label]

    def _scan(self, loads: Sequence[_Load]) -> DataFrame:
        schema = StructType(list(self.schema)).add("load", "string")
        if not loads:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(
            *(f"{escape_glob(self.path)}/{load.folder}" for load in loads)
        )

    def _write(self, df: DataFrame, kind: str, label: str) -> None:
        folder = f"load={self.version() + 1:06d}.{kind}.{label}.{uuid.uuid4().hex[:12]}"
        if not _LOAD_FOLDER_PATTERN.fullmatch(folder):
            raise ValueError(
                f"A label may hold only letters, digits, '_' and '-': {label!r}"
            )
        conformed_df = df.select(*self.schema.names).to(self.schema)
        writer = conformed_df.write.partitionBy(*self.partition_by)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        writer.parquet(f"{self.path}/{folder}")
        (_listing_cache.get() or {}).get(self.path, []).append(folder)
        _log.info("Stored %s/%s", self.path, folder)
