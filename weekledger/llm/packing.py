"""Pack documents into fixed-capacity sequences using best-fit decreasing with conflicts.

Open bins are sorted by remaining capacity, each with one bitmap of its sources and one of its
duplicate clusters. A piece is placed in the first bin that has enough capacity and no conflict
with it, scanning forward from the tightest fit.

Pieces are hash-partitioned into shards of a few thousand, which are packed independently. This
wastes about one bin per shard, and gives every shard the same distribution of sources and clusters
as the corpus. Only ids and sizes are shuffled.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Collection, Hashable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekledger.llm.batches import map_groups
from weekledger.llm.staging import stage
from weekledger.llm.texts import null_to_empty, size_or_word_count

_BINS_PER_SHARD = 2**24
_COPIES_PER_CHUNK = 1024
_PASSTHROUGH_COLUMNS = ("doc_id", "source", "cluster", "copy", "start", "size")
_PLACEMENT_SCHEMA = (
    "doc_id long, source string, cluster long, copy long, start long, size long, "
    "bin_id long, offset long"
)


@dataclass(frozen=True)
class BinConstraints:
    """Limits on a bin's contents. In addition, pieces of one duplicate cluster never share a bin."""

    capacity: int = 2048
    max_sources: int = 4
    apart: Collection[tuple[str | None, str | None]] = ()
    """Pairs of sources that may not share a bin."""

    def __post_init__(self):
        if self.capacity < 1 or self.max_sources < 1:
            raise ValueError("capacity and max_sources must be positive")


def pack_documents(
    docs: DataFrame,
    rules: BinConstraints = BinConstraints(),
    size: Column | None = None,
    cluster: Column | None = None,
    shard_pieces: int = 4096,
) -> DataFrame:
    """Assign every piece of every document a `bin_id` and an `offset` within that bin.

    A piece covers `size` units from `start` of a `doc_id`, and carries its `source` and a hash of
    its `cluster`. Only documents over the capacity are split, into full pieces and a remainder.
    `size` defaults to the word count of `text`, and `cluster` to grouping identical texts.

    A document whose size is null or 0 yields one empty piece. A null cluster has no conflicts, and
    a null source or id is treated as a regular value. Duplicate rows are packed separately and
    numbered from 0 in `copy`. Other columns are ignored. The result is deterministic.
    """
    cluster = null_to_empty("text") if cluster is None else cluster
    metadata = docs.select(
        F.col("doc_id").cast("long"),
        F.col("source").cast("string"),
        F.when(cluster.isNotNull(), F.xxhash64(cluster)).alias("cluster"),
        size_or_word_count(size).alias("all"),
    )
    piece_starts = F.sequence(
        F.lit(0), F.greatest(F.col("all") - 1, F.lit(0)), F.lit(rules.capacity)
    )
    doc_counts = metadata.groupBy(metadata.columns).count()
    distinct_pieces = stage(doc_counts.withColumn("start", F.explode(piece_starts)))
    num_shards = (
        distinct_pieces.agg(F.sum("count")).first()[0] or 0
    ) // shard_pieces + 1

    # Number duplicates in two steps to avoid building one array with an element per copy.
    last_copy = F.col("count") - 1
    pieces = (
        distinct_pieces.withColumn(
            "first",
            F.explode(F.sequence(F.lit(0), last_copy, F.lit(_COPIES_PER_CHUNK))),
        )
        .withColumn(
            "last", F.least(F.col("first") + (_COPIES_PER_CHUNK - 1), last_copy)
        )
        .withColumn("copy", F.explode(F.sequence("first", "last")))
        .withColumn(
            "size", F.least(F.col("all") - F.col("start"), F.lit(rules.capacity))
        )
        .select(
            *_PASSTHROUGH_COLUMNS,
            F.xxhash64(*_PASSTHROUGH_COLUMNS).alias("draw"),
            (-F.col("size")).alias("rank")
        )
        .withColumn("shard", F.pmod("draw", F.lit(num_shards)))
    )
    pack = partial(_pack_shards, rules=rules)
    return map_groups(pieces, ["shard"], ["rank", "draw"], pack, _PLACEMENT_SCHEMA)


def pack_best_fit(
    pieces: Iterable[tuple[int, str | None, Hashable]], rules: BinConstraints
) -> Iterator[tuple[int, int]]:
    """Yield the bin and offset for each (size, source, cluster). Ties go to the oldest bin."""
    source_bits = defaultdict(lambda: 1 << len(source_bits))
    cluster_bits = defaultdict(lambda: 1 << len(cluster_bits), {None: 0})
    conflict_masks = defaultdict(int)
    for left, right in rules.apart:
        conflict_masks[left] |= source_bits[right]
        conflict_masks[right] |= source_bits[left]

    bins: list[tuple[int, int, int, int]] = []
    for size, source, cluster in pieces:
        source_bit = source_bits[source]
        cluster_bit = cluster_bits[cluster]
        for index in range(bisect_left(bins, (size,)), len(bins)):
            remaining, bin_id, source_mask, cluster_mask = bins[index]
            has_conflict = (
                cluster_mask & cluster_bit or source_mask & conflict_masks[source]
            )
            if (
                not has_conflict
                and (source_mask | source_bit).bit_count() <= rules.max_sources
            ):
                del bins[index]
                break
        else:
            remaining = rules.capacity
            bin_id = len(bins)
            source_mask = 0
            cluster_mask = 0
        insort(
            bins,
            (
                remaining - size,
                bin_id,
                source_mask | source_bit,
                cluster_mask | cluster_bit,
            ),
        )
        yield bin_id, rules.capacity - remaining


def _pack_shards(
    batch: pa.RecordBatch, bounds: np.ndarray, rules: BinConstraints
) -> Iterator[pa.RecordBatch]:
    for start, end in zip(bounds, bounds[1:]):
        shard = batch[start:end]
        pieces = zip(
            *(shard[name].to_pylist() for name in ("size", "source", "cluster"))
        )
        local_bin_ids, offsets = np.array(
            list(pack_best_fit(pieces, rules)), np.int64
        ).T
        bin_ids = shard["shard"].to_numpy() * _BINS_PER_SHARD + local_bin_ids
        passthrough = {name: shard[name] for name in _PASSTHROUGH_COLUMNS}
        yield pa.record_batch(passthrough | {"bin_id": bin_ids, "offset": offsets})
