"""Find near-duplicate vectors with random-hyperplane LSH (Charikar, 2002) and exact verification.

Each hash table buckets vectors by the signs of their random projections. Vectors that share a
bucket are compared exactly, tile by tile (see `tiles`), and each pair is counted only in the first
table where it collides. A tile returns only per-vector link counts and a spanning forest, from
which connected components are computed by distributed star contraction.

Identical vectors are deduplicated first, and near-duplicates in skewed buckets are verified against
their centroid instead of pairwise (see `cores`). Only IDs are bucketed, and embeddings are joined
back only for buckets with unverified pairs. Tables are processed a few per pass, so disk usage does
not grow with the number of tables.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekledger.llm.batches import to_numpy_views, to_list_array, map_groups
from weekledger.llm.cores import (
    is_in_core,
    count_links_within_cores,
    with_cores,
    with_singleton_cores,
)
from weekledger.llm.staging import stage, stage_only_result
from weekledger.llm.tiles import TILE_KEYS, replicate_to_incremental_tiles
from weekledger.operators.components import component_roots
from weekledger.operators.salting import salted_join

TABLES_PER_PASS = 16
_MIN_BITS, _MAX_BITS = 8, 40
_BUCKET_KEYS = ("scope", "signature")


@dataclass(frozen=True)
class Hyperplanes:
    """LSH parameters: `tables` hash tables, each using `bits` random hyperplanes."""

    bits: int
    tables: int
    seed: int

    @classmethod
    def tuned(
        cls, count: int, threshold: float, recall: float, seed: int
    ) -> "Hyperplanes":
        """Choose about one bucket per vector and enough tables to reach `recall` at `threshold`."""
        bits = min(max(count.bit_length(), _MIN_BITS), _MAX_BITS)
        miss_prob = 1 - (1 - math.acos(threshold) / math.pi) ** bits
        return cls(
            bits, math.ceil(math.log(1 - recall, miss_prob)) if miss_prob else 1, seed
        )

    def normals(self, dimensions: int) -> np.ndarray:
        """Return integer-valued hyperplane normals with shape (tables, bits, dimensions)."""
        rng = np.random.default_rng([self.seed, dimensions])
        return np.rint(
            rng.standard_normal((self.tables, self.bits, dimensions)) * 2**10
        )


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.999,
    seed: int = 0,
    chunk_vectors: int = 256,
) -> DataFrame:
    """Return each row's `vec_id`, `n_links`, `component_id` (minimum connected ID) and `kept`.

    Two rows are linked if they share a `label` and the double-precision cosine similarity of their
    embeddings is at least `threshold`. There are no false positives. Pairs at the threshold are
    found with probability `recall`, closer pairs more often, and identical vectors always.

    A row has no links if its ID or label is null, or its `embedding` is null, empty, all zeros, or
    contains a null or non-finite value. Vectors of different dimensions are never linked. Rows with
    a duplicate ID are each returned and counted as a link, and share one component. A row with a
    null ID has a null component and is kept. Other columns are ignored. `chunk_vectors` bounds
    per-task memory.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must be in (0, 1] and recall in (0, 1)")
    df = vectors.select(F.col("vec_id").cast("long"), "label", "embedding")
    valid = df.where(_is_valid_vector())

    def compute_components() -> DataFrame:
        points = stage(
            valid.groupBy("label", "embedding")
            .agg(F.min("vec_id").alias("twin"), F.count("*").alias("copies"))
            .withColumn("point", F.monotonically_increasing_id())
        )
        planes = Hyperplanes.tuned(points.count(), threshold, recall, seed)
        links = reduce(
            DataFrame.unionByName, _find_links(points, planes, threshold, chunk_vectors)
        )
        degrees = links.groupBy("point").agg(F.sum("links").alias("links"))
        n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
        link_counts = points.join(degrees, "point", "left").withColumn(
            "n_links", n_links
        )
        joined = salted_join(valid, link_counts, ["label", "embedding"], ["vec_id"])
        linked = stage(joined.select("vec_id", "twin", "n_links"))
        roots = component_roots(
            links.select("twin", "root").union(linked.drop("n_links"))
        )

        invalid = df.where(~_is_valid_vector()).select(
            "vec_id", F.lit(0).alias("n_links")
        )
        all_rows = linked.drop("twin").unionByName(invalid)
        return all_rows.join(roots.toDF("vec_id", "root"), "vec_id", "left").select(
            "vec_id",
            "n_links",
            F.coalesce("root", "vec_id").alias("component_id"),
            F.isnull("root").alias("kept"),
        )

    return stage_only_result(vectors.sparkSession, compute_components)


def _is_valid_vector() -> Column:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    has_id_and_label = F.col("vec_id").isNotNull() & F.col("label").isNotNull()
    return F.coalesce(has_id_and_label & is_finite & is_nonzero, F.lit(False))


def _find_links(
    points: DataFrame, planes: Hyperplanes, threshold: float, chunk_vectors: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of partial `links` counts per `point`, with edges from `twin` to `root`."""
    spark = points.sparkSession
    leaders = stage_only_result(
        spark, partial(_find_skewed_bucket_leaders, points, planes, chunk_vectors)
    )
    if leaders.isEmpty():
        points = with_singleton_cores(points)
    else:
        points = stage_only_result(
            spark, partial(with_cores, points, leaders, threshold)
        )
        yield stage(count_links_within_cores(points))
    for start in range(0, planes.tables, TABLES_PER_PASS):
        run_pass = partial(
            _find_links_in_pass, points, planes, start, threshold, chunk_vectors
        )
        yield stage_only_result(spark, run_pass)


def _find_skewed_bucket_leaders(
    points: DataFrame, planes: Hyperplanes, chunk_vectors: int
) -> DataFrame:
    """Map each `point` in buckets larger than `chunk_vectors` to those buckets' minimum point."""
    entries = stage(_assign_lsh_buckets(points, planes, 0, "point"))
    buckets = entries.groupBy(*_BUCKET_KEYS).agg(
        F.min("point").alias("leader"), F.count("*").alias("n")
    )
    skewed_buckets = stage(buckets.where(F.col("n") > chunk_vectors))
    members = salted_join(entries, skewed_buckets, _BUCKET_KEYS, ["point"])
    return members.groupBy("point").agg(F.min("leader").alias("leader"))


def _assign_lsh_buckets(
    points: DataFrame, planes: Hyperplanes, first_table: int, *keep_cols: str
) -> DataFrame:
    """Assign each point to a bucket in every hash table of the pass starting at `first_table`."""

    @F.arrow_udf("array<long>")
    def hash_vectors(embeddings: pa.Array) -> pa.Array:
        vectors = to_numpy_views(embeddings)
        lengths = np.array([len(vector) for vector in vectors])
        tables = np.arange(
            first_table, min(first_table + TABLES_PER_PASS, planes.tables)
        )
        result = np.empty((len(vectors), len(tables)), np.int64)
        for dimensions in np.unique(lengths):
            (indices,) = np.nonzero(lengths == dimensions)
            matrix = _max_abs_scale([vectors[index] for index in indices])
            signatures = _compute_signatures(matrix, planes.normals(dimensions)[tables])
            result[indices] = tables << _MAX_BITS | signatures
        return to_list_array(result, np.int64)

    return points.select(
        *keep_cols,
        F.xxhash64("label", F.size("embedding")).alias("scope"),
        F.explode(hash_vectors("embedding")).alias("signature"),
    )


def _find_candidate_buckets(entries: DataFrame) -> DataFrame:
    """Return buckets that contain multiple cores, with their `size` and largest core as `main`.

    Near-duplicates collide in most tables. Buckets with identical members are deduplicated, since
    only the first can contribute new pairs.
    """
    hashed = entries.withColumns({"size": F.lit(1), "mark": F.xxhash64("point")}).drop(
        "point"
    )
    agg_exprs = F.sum("size").alias("size"), F.bit_xor("mark").alias("mark")
    cores = hashed.where(is_in_core()).groupBy(*_BUCKET_KEYS, "core").agg(*agg_exprs)
    return (
        cores.unionByName(hashed.where(~is_in_core()))
        .groupBy(*_BUCKET_KEYS)
        .agg(F.max(F.struct("size", "core")).alias("main"), *agg_exprs)
        .where(F.col("size") > F.col("main.size"))
        .groupBy("scope", "size", "main", "mark")
        .agg(F.min("signature").alias("signature"))
        .drop("mark")
    )


def _find_links_in_pass(
    points: DataFrame,
    planes: Hyperplanes,
    first_table: int,
    threshold: float,
    chunk_vectors: int,
) -> DataFrame:
    """Return the `links` count and minimum connected ID for each linked `point` in each tile."""
    entries = stage(_assign_lsh_buckets(points, planes, first_table, "point", "core"))
    members = salted_join(
        entries, stage(_find_candidate_buckets(entries)), _BUCKET_KEYS, ["point"]
    )
    is_oversized = F.col("size") > chunk_vectors
    is_verified = is_oversized & (F.col("core") == F.col("main.core"))
    n_verified = F.when(is_oversized, F.col("main.size")).otherwise(0)
    n_chunks = (
        F.ceil(size / chunk_vectors)
        for size in (n_verified, F.col("size") - n_verified)
    )
    tiled = replicate_to_incremental_tiles(
        members, is_verified, *n_chunks, "point", "signature"
    )
    with_embeddings = tiled.drop("size", "main", "core").join(
        points.drop("label"), "point"
    )
    verify = partial(_verify_tiles, planes=planes, threshold=threshold)
    schema = "point long, twin long, root long, links long"
    return map_groups(
        with_embeddings, [*_BUCKET_KEYS, *TILE_KEYS], ["twin"], verify, schema
    )


def _max_abs_scale(vectors: list[np.ndarray]) -> np.ndarray:
    """Scale each vector to a maximum absolute value of 1 in float64, so squares cannot overflow."""
    matrix = np.array(vectors, np.float64)
    return matrix / np.abs(matrix).max(axis=1, keepdims=True)


def _compute_signatures(matrix: np.ndarray, normals: np.ndarray) -> np.ndarray:
    """Hash each row per table, rounding to integers for determinism across batches and machines."""
    tables, bits, dimensions = normals.shape
    sign_bits = np.rint(matrix * 2**20) @ normals.reshape(-1, dimensions).T > 0
    return sign_bits.reshape(len(matrix), tables, bits) @ (1 << np.arange(bits))


def _verify_tiles(
    batch: pa.RecordBatch, bounds: np.ndarray, planes: Hyperplanes, threshold: float
) -> Iterator[pa.RecordBatch]:
    vectors = to_numpy_views(batch["embedding"])
    normals = {}
    names = ("twin", "copies", "signature", "chunk", *TILE_KEYS)
    vec_ids, copies, signatures, chunks, lows, highs = (
        batch[name].to_numpy() for name in names
    )
    cores = batch["core"].to_numpy()
    links = np.zeros(len(batch), np.int64)
    roots = vec_ids.copy()
    for start, end in zip(bounds, bounds[1:]):
        tile = slice(start, end)
        matrix = _max_abs_scale(vectors[tile])
        dot_products = matrix @ matrix.T
        sq_norms = dot_products.diagonal()
        left, right = np.nonzero(
            dot_products / np.sqrt(np.outer(sq_norms, sq_norms)) >= threshold
        )
        pair_mask = (left < right) & (cores[tile][left] != cores[tile][right])
        if lows[start] != highs[start]:
            pair_mask &= chunks[tile][left] != chunks[tile][right]
        if not pair_mask.any():
            continue
        left = left[pair_mask]
        right = right[pair_mask]
        dimensions = matrix.shape[1]
        if dimensions not in normals:
            normals[dimensions] = planes.normals(dimensions)
        for prior_hashes in _compute_signatures(
            matrix, normals[dimensions][: signatures[start] >> _MAX_BITS]
        ).T:
            is_new = prior_hashes[left] != prior_hashes[right]
            left, right = left[is_new], right[is_new]
            if not len(left):
                break
        np.add.at(links[tile], left, copies[tile][right])
        np.add.at(links[tile], right, copies[tile][left])
        roots[tile] = vec_ids[tile][_label_components(end - start, left, right)]
    columns = {"point": batch["point"], "twin": vec_ids, "root": roots, "links": links}
    yield pa.record_batch(columns).filter(links > 0)


def _label_components(count: int, source: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Label `count` nodes with their component's minimum index, given `source`-`other` edges."""
    roots = np.arange(count)
    while (roots[source] != roots[other]).any():
        edge_roots = roots[source], roots[other]
        np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
