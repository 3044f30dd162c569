"""Exact substring deduplication with a suffix array sharded across the cluster.

A *window* is a run of `length` bytes within one document. It is repeated if it equals a neighbour
in the suffix array. Building one global array would shuffle many times the size of the corpus, so
the array is sharded in a way that co-locates equal windows:

1. A window's *anchor* is its minimum n-gram hash (minimizer). Equal windows have equal anchors,
   and consecutive windows usually do too, so they are shuffled as one *segment* of text.
2. Anchors are counted over the corpus. An anchor that occurs once has no repeated window.
3. Identical segments are deduplicated, with a count, before grouping by anchor. A passage that
   appears in a third of all documents is sorted only once.
4. Each task sorts the suffixes of a shard of anchors, one bucket at a time (see `suffixes`).
5. The segments of a skewed anchor, with too many bytes for a shard, are processed recursively with
   longer n-grams to split them further. At the last level the n-gram is the whole window.

Hashes are used only for partitioning; windows are compared byte for byte.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekledger.llm.batches import (
    to_numpy_views,
    to_list_array,
    map_groups,
    run_start_mask,
    values,
)
from weekledger.llm.hashing import MAX_WINDOW, window_minima
from weekledger.llm.staging import stage, stage_only_result
from weekledger.llm.suffixes import BUCKET_PREFIX, SuffixSorter
from weekledger.llm.texts import digest, null_to_empty, to_utf8_bytes
from weekledger.operators.salting import lookup_join, salted_join

SHARD_BYTES = 2**20
_MAX_SEGMENT_WINDOWS = 1024
_SEGMENTS_PER_BATCH = 10_000

_SEGMENT_SCHEMA = pa.schema(
    {
        "parent": pa.binary(),
        "offset": pa.int32(),
        "anchor": pa.int64(),
        "data": pa.binary(),
        "copies": pa.int64(),
    }
)
_SPAN_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32()})


def remove_repeated_passages(
    docs: DataFrame, length: int = 200, max_anchor_bytes: int = 2**18
) -> DataFrame:
    """Remove from each `text` every `length`-byte window that also occurs elsewhere in the corpus.

    Adds `removed`, the maximal removed spans as end-exclusive UTF-8 offsets, and `kept`, the
    remaining bytes; existing columns with these names are replaced. `kept` is binary because a span
    boundary can split a character. All occurrences are removed, within or across documents,
    including overlapping ones.

    Every row is a separate document regardless of `doc_id`, so duplicate rows count as repeats.
    Null text is treated as empty, and text under `length` bytes is unchanged. `max_anchor_bytes`
    does not affect the result.
    """
    if not BUCKET_PREFIX <= length <= MAX_WINDOW:
        raise ValueError(f"length must be between {BUCKET_PREFIX} and {MAX_WINDOW}")
    # The id only salts the key, to spread the copies of one text over many tasks.
    key = digest(
        F.concat(
            null_to_empty(F.col("doc_id").cast("string")),
            F.lit(":"),
            null_to_empty("text"),
        )
    )
    texts = docs.select(
        key.alias("key"), to_utf8_bytes("text").alias("data"), F.lit(1).alias("copies")
    )
    ngram_sizes = sorted({length // 3, length - length // 12, length})

    def compute_spans() -> DataFrame:
        windows = _find_repeated_windows(texts, length, ngram_sizes, max_anchor_bytes)
        span = F.struct("start", (F.col("stop") + (length - 1)).alias("end"))
        return windows.groupBy("key").agg(
            F.sort_array(F.collect_set(span)).alias("spans")
        )

    repeated_spans = stage_only_result(docs.sparkSession, compute_spans)
    rows = docs.drop("removed", "kept").select(
        F.struct("*").alias("row"), key.alias("key")
    )
    # Texts with no spans to remove are not sent to the Python UDF.
    data = to_utf8_bytes("row.text")
    has_spans = F.col("spans").isNotNull()
    removal_result = _remove_spans(
        F.when(has_spans, data), F.col("spans.start"), F.col("spans.end")
    )
    return (
        rows.join(repeated_spans, "key", "left")
        .withColumn("cut", removal_result)
        .withColumn("kept", F.when(has_spans, F.col("cut.kept")).otherwise(data))
        .select("row", "cut.removed", "kept")
        .select("row.*", "removed", "kept")
    )


def _find_repeated_windows(
    texts: DataFrame, length: int, ngram_sizes: Sequence[int], max_anchor_bytes: int
) -> DataFrame:
    """Return the ranges [`start`, `stop`) of offsets where repeated windows begin, for each `key`.

    `texts` has a `key`, its bytes as `data`, and the number of `copies` that the row represents.
    """
    ngram_size, *larger_sizes = ngram_sizes
    segments = stage(
        _find_shared_segments(texts, length, ngram_size).withColumn(
            "key", digest("data")
        )
    )
    distinct_segments = stage(
        segments.groupBy("anchor", "data").agg(F.sum("copies").alias("copies"))
    )
    distinct_segments = distinct_segments.withColumn("key", digest("data"))

    anchor_sizes = distinct_segments.groupBy("anchor").agg(
        F.sum(F.length("data")).alias("bytes")
    )
    skewed_anchors = anchor_sizes.where(F.col("bytes") > max_anchor_bytes).select(
        "anchor"
    )
    if larger_sizes and not (skewed_anchors := stage(skewed_anchors)).isEmpty():
        regular_segments = lookup_join(
            distinct_segments, skewed_anchors, ["anchor"], ["key"], "left_anti"
        )
        skewed_segments = stage(
            lookup_join(
                distinct_segments, skewed_anchors, ["anchor"], ["key"], "left_semi"
            )
        )
        skewed_repeats = _find_repeated_windows(
            skewed_segments, length, larger_sizes, max_anchor_bytes
        )
        repeats = _find_repeats_by_anchor(regular_segments, length).unionByName(
            skewed_repeats
        )
    else:
        repeats = _find_repeats_by_anchor(distinct_segments, length)

    occurrences = segments.select("key", "parent", "offset")
    return salted_join(
        occurrences, stage(repeats), ["key"], ["parent", "offset"]
    ).select(
        F.col("parent").alias("key"),
        (F.col("offset") + F.col("start")).alias("start"),
        (F.col("offset") + F.col("stop")).alias("stop"),
    )


def _split_into_segments(
    data: bytes, length: int, ngram_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each segment's first window and anchor, and whether the anchor recurs within it.

    Periodic text has the same anchor at many consecutive positions; these form one segment.
    """
    first_windows, _, anchors = window_minima(
        np.frombuffer(data, np.uint8), ngram_size, length - ngram_size + 1
    )
    is_start = run_start_mask(anchors)
    if is_start.all():
        return first_windows, anchors, ~is_start
    is_start |= run_start_mask(first_windows // _MAX_SEGMENT_WINDOWS)
    return (
        first_windows[is_start],
        anchors[is_start],
        ~np.append(is_start[1:], True)[is_start],
    )


def _find_shared_segments(texts: DataFrame, length: int, ngram_size: int) -> DataFrame:
    """Return the segments whose anchor occurs more than once, with their `parent` key and `offset`.

    Only singleton anchors are joined back to their texts, which avoids a join on frequent anchors.
    """

    @F.arrow_udf("array<long>")
    def extract_anchors(column: pa.Array) -> pa.Array:
        segmented = (
            _split_into_segments(data, length, ngram_size) for data in values(column)
        )
        return to_list_array(
            [anchors.repeat(recurs + 1) for _, anchors, recurs in segmented], np.int64
        )

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            columns = (values(batch[name]) for name in ("key", "data", "copies"))
            for key, data, copies, singletons in zip(
                *columns, to_numpy_views(batch["lone"])
            ):
                first_windows, anchors, _ = _split_into_segments(
                    data, length, ngram_size
                )
                starts = [*first_windows.tolist(), len(data)]
                skipped_anchors = set(singletons.tolist())
                for anchor, start, next_start in zip(
                    anchors.tolist(), starts, starts[1:]
                ):
                    if anchor not in skipped_anchors:
                        segment = data[start : next_start + length - 1]
                        rows.append((key, start, anchor, segment, copies))
                if len(rows) >= _SEGMENTS_PER_BATCH:
                    yield pa.record_batch(list(zip(*rows)), _SEGMENT_SCHEMA)
                    rows = []
        if rows:
            yield pa.record_batch(list(zip(*rows)), _SEGMENT_SCHEMA)

    keyed_texts = texts.select(
        "key", "data", "copies", F.xxhash64("key").alias("route")
    )
    singleton_anchors = (
        keyed_texts.select(
            "route", "copies", F.explode(extract_anchors("data")).alias("anchor")
        )
        .groupBy("anchor")
        .agg(F.sum("copies").alias("copies"), F.min("route").alias("route"))
        .where(F.col("copies") == 1)
        .groupBy("route")
        .agg(F.collect_list("anchor").alias("lone"))
    )
    schema = "parent binary, offset int, anchor long, data binary, copies long"
    return keyed_texts.join(stage(singleton_anchors), "route", "left").mapInArrow(
        extract_segments, schema
    )


def _find_repeats_by_anchor(segments: DataFrame, length: int) -> DataFrame:
    find_repeats = partial(_find_repeats_in_groups, length=length)
    return map_groups(
        segments, ["anchor"], [], find_repeats, "key binary, start int, stop int"
    )


def _find_repeats_in_groups(
    segments: pa.RecordBatch, bounds: np.ndarray, length: int
) -> Iterator[pa.RecordBatch]:
    """Batch whole anchor groups into shards of about `SHARD_BYTES` and find the repeats in each."""
    offsets = np.append(0, pc.binary_length(segments["data"]).to_numpy().cumsum())
    shard_starts = bounds[:-1][run_start_mask(offsets[bounds[:-1]] // SHARD_BYTES)]
    for start, end in zip(shard_starts, [*shard_starts[1:], len(segments)]):
        yield _find_repeats_in_shard(segments[start:end], length)


def _find_repeats_in_shard(segments: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Find windows that have multiple copies or equal a neighbour in the shard's suffix array."""
    sizes = pc.binary_length(segments["data"]).to_numpy()
    offsets = sizes.cumsum() - sizes
    window_counts = sizes - (length - 1)
    window_starts = np.arange(window_counts.sum()) + (
        np.arange(len(sizes)) * (length - 1)
    ).repeat(window_counts)
    is_repeated = np.zeros(sizes.sum(), bool)
    is_repeated[window_starts] = (segments["copies"].to_numpy() > 1).repeat(
        window_counts
    )

    sorter = SuffixSorter(b"".join(values(segments["data"])))
    windows = sorter.substrings(length)
    for suffixes in sorter.buckets(window_starts):
        (duplicate_indices,) = np.nonzero(~run_start_mask(windows[suffixes]))
        is_repeated[suffixes[duplicate_indices]] = is_repeated[
            suffixes[duplicate_indices - 1]
        ] = True

    run_bounds = np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2)
    segment_indices = np.searchsorted(offsets, run_bounds[:, 0], "right") - 1
    start, stop = (run_bounds.T - offsets[segment_indices]).astype(np.int32)
    return pa.record_batch(
        {"key": segments["key"].take(segment_indices), "start": start, "stop": stop}
    )


def _remove_spans(data: Column, starts: Column, ends: Column) -> Column:
    """Merge sorted, possibly overlapping spans into `removed`; return the other bytes as `kept`."""

    @F.arrow_udf("removed array<struct<start: int, end: int>>, kept binary")
    def merge_and_remove_spans(
        texts: pa.Array, batch_starts: pa.Array, batch_ends: pa.Array
    ) -> pa.Array:
        removed, kept = [], []
        for text, span_starts, span_ends in zip(
            values(texts), to_numpy_views(batch_starts), to_numpy_views(batch_ends)
        ):
            boundaries = []
            for start, end in zip(span_starts.tolist(), span_ends.tolist()):
                if boundaries and start <= boundaries[-1]:
                    boundaries[-1] = max(boundaries[-1], end)
                else:
                    boundaries += start, end
            removed.append(list(zip(boundaries[::2], boundaries[1::2])))
            kept_ranges = zip([0, *boundaries[1::2]], [*boundaries[::2], None])
            kept.append(
                text and b"".join(text[start:end] for start, end in kept_ranges)
            )
        columns = [pa.array(removed, pa.list_(_SPAN_TYPE)), pa.array(kept, pa.binary())]
        return pa.StructArray.from_arrays(columns, ["removed", "kept"])

    return merge_and_remove_spans(data, starts, ends)
