"""Convert documents to sets of word shingles and prune those that cannot match any other.

Each shingle is represented by a 64-bit hash. The probability of a hash collision between two
1,000-word documents is below one in 10 ** 12.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekledger import tuning
from weekledger.llm.batches import (
    BUNDLE_SCHEMA,
    pack_bundles,
    to_list_array,
    map_groups,
    shuffle_in_stages,
    run_start_mask,
    unpack_bundles,
)
from weekledger.llm.hashing import rolling_hashes
from weekledger.llm.staging import stage
from weekledger.llm.texts import to_utf8_bytes
from weekledger.llm.words import iter_word_batches, hash_words
from weekledger.operators.salting import lookup_join

# Input bytes per bucket. A task holds all the shingles of one bucket in memory.
_BUCKET_BYTES = 2**23
# Input bytes whose shingles fill a bundle, so a bucket can send full bundles to `_FAN_OUT` others.
_BUNDLE_BYTES = 2**11
_FAN_OUT = _BUCKET_BYTES // _BUNDLE_BYTES
_ID_BYTES = 8
_BUCKETS_PER_TASK = 4
_SLOT_MASK = 2**20 - 1

# Bundled pair types: (doc_id, set size), (shingle, doc_id) and (doc_id, unshared shingle count).
_SIZE, _HOLDER, _OWN = range(3)


def iter_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct `width`-word shingle hashes. A shorter text forms one shingle.

    Words are split on ASCII whitespace, and only A to Z are lowercased.
    """
    for words in iter_word_batches(texts):
        word_hashes = hash_words(words)
        window_hashes = rolling_hashes(word_hashes, width)
        for start, end in pairwise(words.bounds.tolist()):
            if end - start >= width:
                hashes = window_hashes[start : end - width + 1]
            else:
                hashes = rolling_hashes(word_hashes[start:end], max(end - start, 1))
            hashes.sort()
            yield hashes[run_start_mask(hashes)]


def shingle_documents(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return each row's `doc_id`, shingle set `size` and, for match candidates, its `shingles`.

    A set can only reach the threshold if at least that fraction of it occurs in other documents.
    Most documents have too many unshared shingles to qualify, so their `shingles` are left empty.
    """

    @F.arrow_udf("array<long>")
    def compute_shingles(column: pa.Array) -> pa.Array:
        return to_list_array(list(iter_shingle_sets(column, width)), np.int64)

    texts = docs.select(
        F.col("doc_id").cast("long"), to_utf8_bytes("text").alias("text")
    )
    texts_with_id = texts.where(F.col("doc_id").isNotNull())
    flagged = stage(_prefilter_candidates(texts_with_id, width, threshold))
    candidate_ids = flagged.where("can_match").select("doc_id")
    candidates = lookup_join(
        texts_with_id, candidate_ids, ["doc_id"], ["text"], "left_semi"
    )
    with_shingles = (
        candidates.union(texts.where(F.col("doc_id").isNull()))
        .select("doc_id", compute_shingles("text").alias("shingles"))
        .select("doc_id", F.size("shingles").cast("long").alias("size"), "shingles")
    )
    empty_shingles = F.array().cast("array<long>")
    pruned = flagged.where("NOT can_match").select("doc_id", "size", empty_shingles)
    return stage(with_shingles.union(pruned))


def _prefilter_candidates(
    texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return each `doc_id`, its set `size`, and a `can_match` flag based on its unshared shingles.

    Only shingles in the lower part of the hash range are counted, across all documents. That is
    enough to prune a typical document, and false positives simply go on to the exact join.
    Rows with duplicate ids are never pruned, because their counts can't be separated.

    The first shuffle groups document ids by shingle, and the second groups counts by document.
    """
    total_bytes = texts.agg(F.sum(F.length("text") + _ID_BYTES)).first()[0] or 0
    buckets = _bucket_count(total_bytes, tuning.shuffle_partitions(texts.sparkSession))
    fan_out = min(buckets, _FAN_OUT)
    partition_fn = partial(
        _partition_shingles, width=width, threshold=threshold, buckets=fan_out
    )
    count_fn = partial(_count_unshared_shingles, buckets=fan_out)
    flag_fn = partial(_flag_match_candidates, threshold=threshold)
    partitioned = shuffle_in_stages(
        texts.mapInArrow(partition_fn, BUNDLE_SCHEMA), fan_out, buckets
    )
    counts = shuffle_in_stages(
        map_groups(partitioned, ["bucket"], [], count_fn, BUNDLE_SCHEMA),
        fan_out,
        buckets,
    )
    return map_groups(
        counts, ["bucket"], [], flag_fn, "doc_id long, size long, can_match boolean"
    )


def _bucket_count(total_bytes: int, n_tasks: int) -> int:
    """Choose enough buckets to bound memory, adding more for parallelism while bundles stay full.

    Each bucket sends counts to every other, so n buckets need enough input to fill n ** 2 bundles.
    """
    max_full_buckets = isqrt(total_bytes // _BUNDLE_BYTES)
    return max(
        total_bytes // _BUCKET_BYTES + 1,
        min(_BUCKETS_PER_TASK * n_tasks, max_full_buckets),
    )


def _partition_shingles(
    batches: Iterator[pa.RecordBatch], width: int, threshold: Fraction, buckets: int
) -> Iterator[pa.RecordBatch]:
    max_hash = np.uint64(min(Fraction(3, 2) * (1 - threshold), 1) * (2**64 - 1) // 1)
    for batch in batches:
        ids = batch["doc_id"].to_numpy()
        sizes = []
        sampled_hashes = []
        for hashes in iter_shingle_sets(batch["text"], width):
            sizes.append(len(hashes))
            sampled_hashes.append(hashes[hashes <= max_hash])
        shingles = to_list_array(sampled_hashes, np.int64)
        shingle_doc_ids = ids.repeat(shingles.value_lengths().to_numpy())
        yield pack_bundles(
            _SIZE, *_limit_two_per_key(ids, np.array(sizes, np.int64)), buckets
        )
        yield pack_bundles(
            _HOLDER,
            *_limit_two_per_key(shingles.values.to_numpy(), shingle_doc_ids),
            buckets
        )


def _limit_two_per_key(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Keep at most two pairs per key, which is enough to detect duplicates without hot-key skew."""
    sorted_keys = np.sort(keys)
    is_hot_slot = np.zeros(_SLOT_MASK + 1, bool)
    is_hot_slot[sorted_keys[2:][sorted_keys[2:] == sorted_keys[:-2]] & _SLOT_MASK] = (
        True
    )
    # argsort is much slower than sort, so only run it on keys that may be hot.
    (candidate_indices,) = is_hot_slot[keys & _SLOT_MASK].nonzero()
    order = candidate_indices[keys[candidate_indices].argsort()]
    sorted_keys = keys[order]
    keep_mask = np.ones(len(keys), bool)
    keep_mask[order[2:][sorted_keys[2:] == sorted_keys[:-2]]] = False
    return keys[keep_mask], values[keep_mask]


def _count_unshared_shingles(
    batch: pa.RecordBatch, _: np.ndarray, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Count the shingles unique to each document, and pass the set sizes through."""
    shingles, doc_ids = unpack_bundles(_HOLDER, batch)
    order = shingles.argsort()
    is_run_start = run_start_mask(shingles[order])
    is_unshared = is_run_start & np.roll(is_run_start, -1)
    yield pack_bundles(
        _OWN, *np.unique(doc_ids[order[is_unshared]], return_counts=True), buckets
    )
    yield pack_bundles(_SIZE, *unpack_bundles(_SIZE, batch), buckets)


def _flag_match_candidates(
    batch: pa.RecordBatch, _: np.ndarray, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    row_ids, row_sizes = unpack_bundles(_SIZE, batch)
    ids, first_indices, row_counts = np.unique(
        row_ids, return_index=True, return_counts=True
    )
    partial_ids, partial_counts = unpack_bundles(_OWN, batch)
    sizes = row_sizes[first_indices]
    n_unshared = np.zeros(len(ids), np.int64)
    np.add.at(n_unshared, ids.searchsorted(partial_ids), partial_counts)
    numerator, denominator = threshold.as_integer_ratio()
    can_match = (row_counts > 1) | (
        denominator * (sizes - n_unshared) >= numerator * sizes
    )
    yield pa.record_batch({"doc_id": ids, "size": sizes, "can_match": can_match})
