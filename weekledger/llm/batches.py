"""Helpers for converting between Arrow batches and NumPy arrays inside Spark tasks."""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_VALUES_PER_CHUNK = 256
_PAIRS_PER_BUNDLE = 128
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

BUNDLE_SCHEMA = "bucket long, kind long, keys array<long>, values array<long>"

GroupFunction = Callable[[pa.RecordBatch, np.ndarray], Iterator[pa.RecordBatch]]


def values(column: pa.Array) -> Iterator:
    """Yield a column's Python values, converting in chunks to avoid copying the whole batch."""
    for start in range(0, len(column), _VALUES_PER_CHUNK):
        yield from column.slice(start, _VALUES_PER_CHUNK).to_pylist()


def to_numpy_views(column: pa.ListArray) -> list[np.ndarray]:
    """Return a zero-copy NumPy view of each numeric list. Null lists become empty arrays."""
    flat = column.values.to_numpy()
    offsets = column.offsets.to_pylist()
    return [flat[start:stop] for start, stop in zip(offsets, offsets[1:])]


def to_list_array(arrays: Sequence[np.ndarray], dtype: type) -> pa.ListArray:
    """Build an Arrow list array with one list per NumPy array."""
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    flat = np.concatenate([np.empty(0, dtype), *arrays], dtype=dtype, casting="unsafe")
    return pa.ListArray.from_arrays(offsets, flat)


def run_start_mask(items: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first item in each run of equal values."""
    is_run_start = np.ones(len(items), bool)
    is_run_start[1:] = items[1:] != items[:-1]
    return is_run_start


def pack_bundles(
    kind: int, keys: np.ndarray, vals: np.ndarray, buckets: int
) -> pa.RecordBatch:
    """Hash-partition int64 key-value pairs by key and pack them into `BUNDLE_SCHEMA` rows.

    Spark has a per-row overhead, so bundles are much cheaper to shuffle than individual pairs.
    """
    scaled_hashes = (
        keys.view(np.uint64) * _HASH_MULTIPLIER >> np.uint64(32)
    ) * np.uint64(buckets)
    bucket_ids = (scaled_hashes >> np.uint64(32)).astype(np.min_scalar_type(buckets))
    order = bucket_ids.argsort(kind="stable")
    is_bundle_start = run_start_mask(bucket_ids[order])
    is_bundle_start[::_PAIRS_PER_BUNDLE] = True
    (bundle_starts,) = is_bundle_start.nonzero()
    offsets = np.append(bundle_starts, len(keys)).astype(np.int32)
    return pa.record_batch(
        {
            "bucket": bucket_ids[order[bundle_starts]].astype(np.int64),
            "kind": np.full(len(bundle_starts), kind, np.int64),
            "keys": pa.ListArray.from_arrays(offsets, keys[order]),
            "values": pa.ListArray.from_arrays(offsets, vals[order]),
        }
    )


def unpack_bundles(kind: int, bundles: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened keys and values of all bundles of the given kind."""
    matching = bundles.filter(bundles["kind"].to_numpy() == kind)
    return (
        matching["keys"].flatten().to_numpy(),
        matching["values"].flatten().to_numpy(),
    )


def shuffle_in_stages(bundles: DataFrame, fan_out: int, buckets: int) -> DataFrame:
    """Rebucket bundles from `fan_out` to `buckets` buckets, up to `fan_out`-fold per shuffle.

    Each batch emits at least one row per destination bucket. Batch and bucket counts both grow
    with the input, so a single-stage shuffle would have quadratic cost.
    """
    n_buckets = fan_out
    while n_buckets < buckets:
        n_buckets = min(n_buckets * fan_out, buckets)
        shuffled = bundles.repartition("bucket").sortWithinPartitions("bucket")
        bundles = shuffled.mapInArrow(
            partial(_rebucket_bundles, buckets=n_buckets), BUNDLE_SCHEMA
        )
    return bundles


def _rebucket_bundles(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for kind in batch["kind"].unique().to_pylist():
            yield pack_bundles(kind, *unpack_bundles(kind, batch), buckets)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    apply: GroupFunction,
    schema: str,
) -> DataFrame:
    """Like `applyInArrow`, but process many groups per call to handle millions of small groups.

    `apply` receives a batch of complete groups, each sorted by `order`, and their boundaries: each
    group's start offset, then the last group's end offset. Keys must be non-null integers. Each
    group is held in memory, so the caller must bound its size.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for incoming in batches:
            batch = pa.concat_batches([*pending, incoming])
            bounds = np.flatnonzero(
                np.any([run_start_mask(batch[key].to_numpy()) for key in keys], 0)
            )
            if len(bounds) > 1:
                yield from apply(batch.slice(0, bounds[-1]), bounds)
            pending = [batch.slice(start) for start in bounds[-1:]]
        for batch in pending:
            yield from apply(batch, np.array([0, len(batch)]))

    grouped = rows.repartition(*keys).sortWithinPartitions(*keys, *order)
    return grouped.mapInArrow(process_partition, schema)
