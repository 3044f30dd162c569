"""Exact Jaccard similarity self-join on word shingles, using signature trees over tiles.

1. Documents that cannot match are filtered out (`shingles`), and identical sets are deduplicated.
2. Prefix filtering: with shingles sorted by ascending frequency, two sets that meet the threshold
   share a prefix shingle. A shingle's *block* is the minimum id of the sets that have it in their
   prefix. Sets are assigned to the blocks of their prefix, so near-duplicates are compared once or
   twice rather than once per shingle.
3. Blocks are split into tiles (`tiles`), and each tile is joined by signature trees (`signatures`).

For grouping, a large block is first joined only within its chunks, which connects a large cluster
of near-duplicates at linear cost. The remaining tiles cover only pairs that aren't yet connected.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekledger.llm.batches import GroupFunction, to_numpy_views, map_groups
from weekledger.llm.shingles import shingle_documents
from weekledger.llm.signatures import (
    SimilarityJoin,
    SpanningJoin,
    build_tree,
    build_leaves,
)
from weekledger.llm.staging import stage, stage_only_result
from weekledger.llm.tiles import (
    TILE_KEYS,
    assign_chunk,
    replicate_to_incremental_tiles,
    replicate_to_tiles,
)
from weekledger.operators.components import component_roots
from weekledger.operators.salting import lookup_join, salted_join

CHUNK_SHINGLES = 2**16
# Minimum weight per set, which also bounds the number of sets in a chunk.
_MIN_WEIGHT = 256


def find_near_duplicate_groups(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.75,
    chunk_shingles: int = CHUNK_SHINGLES,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (its component's minimum id).

    Two documents are linked if the exact Jaccard similarity of their `width`-word shingle sets is
    at least `threshold`. A text with fewer words is a single shingle. Texts that are null or have
    no words are never linked, nor are null ids, whose component is null. Rows with a duplicate id
    are all returned, and the id is linked through all of its texts. Other columns are ignored.
    `chunk_shingles` bounds memory per task and does not affect the result.
    """
    exact_threshold = _to_fraction(threshold)

    def compute() -> DataFrame:
        shingled = shingle_documents(docs, width, exact_threshold)
        sets, doc_to_set = _deduplicate_sets(shingled)
        roots = _find_component_roots(
            sets,
            _assign_blocks(sets, exact_threshold),
            doc_to_set,
            exact_threshold,
            chunk_shingles,
        )
        return shingled.join(roots.toDF("doc_id", "root"), "doc_id", "left").select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.coalesce("root", "doc_id").alias("component_id"),
        )

    return stage_only_result(docs.sparkSession, compute)


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep the document with the minimum id in each group from `find_near_duplicate_groups`.

    If that id has several rows, the one whose text sorts first is kept. All rows with a null id
    are kept, and all columns are preserved.
    """
    groups = find_near_duplicate_groups(docs, width, threshold)
    is_canonical = (F.col("doc_id") == F.col("component_id")).alias("is_least")
    id_counts = groups.dropna().groupBy("doc_id", is_canonical).count()
    duplicate_ids = stage(id_counts.where("NOT is_least OR count > 1").drop("count"))
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    deduplicated = lookup_join(
        rows, duplicate_ids, ["doc_id"], ["row.text"], "left_anti"
    )
    if not (repeated_canonical_ids := duplicate_ids.where("is_least")).isEmpty():
        first_row = F.min_by(
            "row", F.struct(F.isnull("row.text"), "row.text", F.to_json("row"))
        )
        candidates = lookup_join(
            rows, repeated_canonical_ids, ["doc_id"], ["row.text"], "left_semi"
        )
        deduplicated = deduplicated.union(candidates.groupBy("doc_id").agg(first_row))
    return deduplicated.select("row.*")


def count_similarity_links(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.75,
    chunk_shingles: int = CHUNK_SHINGLES,
) -> DataFrame:
    """Return the `doc_id` of each linked row and `n_links`, the number of rows it is linked to.

    Links are defined as in `find_near_duplicate_groups`. They are counted within tiles and never
    materialized, but unlike grouping, counting needs every tile of a near-duplicate cluster.
    """
    exact_threshold = _to_fraction(threshold)

    def compute() -> DataFrame:
        sets, doc_to_set = _deduplicate_sets(
            shingle_documents(docs, width, exact_threshold)
        )
        members = _assign_blocks(sets, exact_threshold)
        num_chunks = _chunk_count(F.col("weight"), F.col("members"), chunk_shingles)
        tiled = replicate_to_tiles(members, assign_chunk(num_chunks, "set"), num_chunks)
        blocks_per_set = members.groupBy("set").agg(
            F.collect_list("block").alias("blocks")
        )
        count_links = partial(_count_links_in_tiles, threshold=exact_threshold)
        partial_counts = _map_tiles(
            tiled, sets.join(blocks_per_set, "set"), count_links, "set long, links long"
        )
        totals = partial_counts.groupBy("set").agg(F.sum("links").alias("links"))
        n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
        joined = salted_join(doc_to_set, totals, ["set"], ["doc_id"], "left")
        return joined.select("doc_id", n_links.alias("n_links")).where(
            F.col("n_links") > 0
        )

    return stage_only_result(docs.sparkSession, compute)


def _to_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(10**6)


def _deduplicate_sets(shingled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct shingle sets and a mapping from each row to its set.

    `set` is the set's surrogate key and `label` is its minimum `doc_id`.
    """
    fingerprint = F.struct(F.xxhash64("shingles"), F.xxhash64("size", "shingles"))
    valid_rows = shingled.where(F.col("doc_id").isNotNull() & (F.size("shingles") > 0))
    valid_rows = valid_rows.withColumn("identity", fingerprint)
    sets = stage(
        valid_rows.groupBy("identity", "size", "shingles")
        .agg(F.min("doc_id").alias("label"), F.count("*").alias("copies"))
        .withColumn("set", F.monotonically_increasing_id())
    )
    set_ids = sets.select("identity", "set", "label", "copies")
    doc_to_set = salted_join(
        valid_rows.select("doc_id", "identity"), set_ids, ["identity"], ["doc_id"]
    )
    return sets.drop("identity"), doc_to_set.drop("identity")


def _assign_blocks(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per `set` and block, with the block's `members` count and total `weight`."""
    postings = sets.select("set", F.explode("shingles").alias("shingle"))
    shared_shingles = stage(
        postings.groupBy("shingle").count().where(F.col("count") > 1)
    )
    by_frequency = (
        salted_join(postings, shared_shingles, ["shingle"], ["set"])
        .groupBy("set")
        .agg(F.sort_array(F.collect_list(F.struct("count", "shingle"))).alias("shared"))
        .join(sets.select("set", "label", "size"), "set")
    )
    # Shingles unique to one set come first in its prefix, but can't produce a candidate pair.
    numerator, denominator = threshold.as_integer_ratio()
    min_overlap = F.expr(f"({numerator} * size + {denominator - 1}) DIV {denominator}")
    prefix = F.slice(
        "shared.shingle", 1, F.greatest(F.size("shared") - min_overlap + 1, F.lit(0))
    )
    set_weight = F.greatest("size", F.lit(_MIN_WEIGHT)).alias("own_weight")
    shingle = F.explode(prefix).alias("shingle")
    prefixes = stage(by_frequency.select("set", "label", set_weight, shingle))

    shingle_blocks = prefixes.groupBy("shingle").agg(
        F.min("set").alias("block"), F.count("*").alias("n")
    )
    assignments = salted_join(
        prefixes, shingle_blocks.where(F.col("n") > 1), ["shingle"], ["set"]
    )
    members = stage(
        assignments.select("block", "set", "label", "own_weight").distinct()
    )
    block_sizes = members.groupBy("block").agg(*_block_size_aggregates())
    return stage(salted_join(members, block_sizes, ["block"], ["set"]))


def _block_size_aggregates() -> list[Column]:
    return [F.count("*").alias("members"), F.sum("own_weight").alias("weight")]


def _chunk_count(weight: Column, num_members: Column, chunk_shingles: int) -> Column:
    return F.least(F.ceil(weight / chunk_shingles), num_members)


def _find_component_roots(
    sets: DataFrame,
    members: DataFrame,
    doc_to_set: DataFrame,
    threshold: Fraction,
    chunk_shingles: int,
) -> DataFrame:
    """Map each non-root id to its root, the minimum id in its connected component."""
    link_tiles = partial(_link_in_tiles, threshold=threshold)

    def find_links(tiled: DataFrame) -> DataFrame:
        return _map_tiles(
            tiled, sets.drop("copies"), link_tiles, "label long, root long"
        )

    # Use two independent chunk assignments, so that a block's chunks overlap and their links connect.
    num_chunks = _chunk_count(F.col("weight"), F.col("members"), chunk_shingles)
    chunk_ids = [
        assign_chunk(num_chunks, "set", "block", F.lit(seed)) for seed in range(2)
    ]
    chunked = members.withColumn(
        "chunk", F.explode(F.array_distinct(F.array(*chunk_ids)))
    )
    intra_chunk_links = find_links(
        chunked.withColumns(dict.fromkeys(TILE_KEYS, F.col("chunk")))
    )
    roots = component_roots(
        intra_chunk_links.union(doc_to_set.select("doc_id", "label"))
    ).toDF("label", "root")

    multi_chunk_members = members.where(num_chunks > 1)
    if multi_chunk_members.isEmpty():
        return roots
    with_roots = multi_chunk_members.join(roots, "label", "left")
    relabelled = stage(with_roots.withColumn("label", F.coalesce("root", "label")))
    tiled = _build_unresolved_tiles(relabelled, chunk_shingles)
    merged_roots = component_roots(find_links(tiled)).toDF("root", "final")
    remapped = salted_join(roots, merged_roots, ["root"], ["label"], "left")
    return remapped.select("label", F.coalesce("final", "root")).union(merged_roots)


def _build_unresolved_tiles(members: DataFrame, chunk_shingles: int) -> DataFrame:
    """Build tiles covering each block's pairs, except those within its highest-weight component."""
    main_components = (
        members.groupBy("block", "label")
        .agg(*_block_size_aggregates())
        .groupBy("block")
        .agg(F.max(F.struct("weight", "members", "label")).alias("main"))
    )
    main = F.col("main")
    num_main_chunks = _chunk_count(main["weight"], main["members"], chunk_shingles)
    other_totals = (F.col(name) - main[name] for name in ("weight", "members"))
    num_other_chunks = _chunk_count(*other_totals, chunk_shingles)
    is_main = F.col("label") == main["label"]
    joined = salted_join(members, main_components, ["block"], ["set"])
    return replicate_to_incremental_tiles(
        joined, is_main, num_main_chunks, num_other_chunks, "set"
    )


def _map_tiles(
    tiled: DataFrame, sets: DataFrame, func: GroupFunction, schema: str
) -> DataFrame:
    """Join each set to its tile assignments and apply `func` to the tiles."""
    assignments = stage(tiled.select("block", *TILE_KEYS, "chunk", "set", "label"))
    tile_rows = lookup_join(sets.drop("label"), assignments, ["set"], ["set"])
    return map_groups(tile_rows, ["block", *TILE_KEYS], ["chunk"], func, schema)


def _find_tile_pairs(
    join: SimilarityJoin, sets: list[np.ndarray], sizes: list[int], chunk_ids: list[int]
) -> Iterator:
    """Return the row index pairs that `join` matches in one tile. Rows must be sorted by chunk."""
    leaves = build_leaves(sets, sizes)
    split_index = chunk_ids.count(chunk_ids[0])
    if split_index == len(leaves):
        return join.within(build_tree(leaves))
    return join.between(
        build_tree(leaves[:split_index]), build_tree(leaves[split_index:])
    )


def _iter_tiles(
    batch: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[tuple[slice, tuple]]:
    """Yield the row slice and (sets, sizes, chunk ids) of each tile that has candidate pairs."""
    sets = to_numpy_views(batch["shingles"])
    sizes, chunk_ids, low_chunks, high_chunks = (
        batch[name].to_pylist() for name in ("size", "chunk", *TILE_KEYS)
    )
    for start, end in zip(bounds, bounds[1:]):
        if end - start > 1 and (chunk_ids[start], chunk_ids[end - 1]) == (
            low_chunks[start],
            high_chunks[start],
        ):
            rows = slice(start, end)
            yield rows, (sets[rows], sizes[rows], chunk_ids[rows])


def _link_in_tiles(
    batch: pa.RecordBatch, bounds: np.ndarray, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    labels, links = batch["label"].to_pylist(), set()
    for rows, tile in _iter_tiles(batch, bounds):
        join = SpanningJoin(threshold, labels[rows])
        for pair in _find_tile_pairs(join, *tile):
            join.connect(*pair)
        links.update(
            (label, join.root(index)) for index, label in enumerate(labels[rows])
        )
    edges = np.array([link for link in links if link[0] != link[1]], np.int64).reshape(
        -1, 2
    )
    yield pa.record_batch({"label": edges[:, 0], "root": edges[:, 1]})


def _count_links_in_tiles(
    batch: pa.RecordBatch, bounds: np.ndarray, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Count links per set. A pair that shares several blocks is counted only in the lowest one."""
    block_ids = batch["block"].to_pylist()
    copies = batch["copies"].to_pylist()
    blocks_per_row = [set(row_blocks) for row_blocks in batch["blocks"].to_pylist()]
    link_counts = np.zeros(len(batch), np.int64)
    for rows, tile in _iter_tiles(batch, bounds):
        for pair in _find_tile_pairs(SimilarityJoin(threshold), *tile):
            left, right = (rows.start + index for index in pair)
            if min(blocks_per_row[left] & blocks_per_row[right]) == block_ids[left]:
                link_counts[left] += copies[right]
                link_counts[right] += copies[left]
    yield pa.record_batch({"set": batch["set"], "links": link_counts}).filter(
        link_counts > 0
    )
