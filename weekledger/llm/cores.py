"""Detect cores: dense clusters of vectors that can all be linked without pairwise comparison.

By the triangle inequality for angular distance, any two vectors within half the threshold angle of
a centroid meet the similarity threshold. One exact cosine similarity per member therefore verifies
every pair, so the cost of a near-duplicate cluster is linear in its size rather than quadratic.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekledger.llm.batches import to_numpy_views, to_list_array
from weekledger.llm.staging import stage
from weekledger.operators.salting import salted_join

# Safety margin well above cosine rounding error, so no pair below the threshold ends up in a core.
_TOLERANCE = 1e-9


def with_cores(points: DataFrame, leaders: DataFrame, threshold: float) -> DataFrame:
    """Add a `core` column: a shared negative ID for core members, otherwise the `point` ID.

    `leaders` assigns some points to candidate clusters, keyed by `leader`. In each cluster, points
    whose `embedding` is close enough to the centroid form a core. A poor candidate cluster only
    yields a smaller core and does not affect correctness.
    """
    min_cosine = math.cos(math.acos(threshold) / 2) + _TOLERANCE

    @F.arrow_udf("boolean")
    def is_close(vectors: pa.Array, centroids: pa.Array) -> pa.Array:
        pairs = zip(to_numpy_views(vectors), to_numpy_views(centroids))
        cosines = np.array(
            [
                _l2_normalise(vector) @ _l2_normalise(centroid)
                for vector, centroid in pairs
            ]
        )
        return pa.array(cosines >= min_cosine)

    joined = stage(points.join(leaders, "point", "left"))
    members = joined.where(F.col("leader").isNotNull())
    with_centroid = salted_join(
        members, stage(_compute_centroids(members)), ["leader"], ["point"]
    )
    core = F.when(is_close("embedding", "centre"), -1 - F.col("leader")).otherwise(
        F.col("point")
    )
    singletons = with_singleton_cores(
        joined.where(F.col("leader").isNull()).select(*points.columns)
    )
    return with_centroid.select(*points.columns, core.alias("core")).unionByName(
        singletons
    )


def with_singleton_cores(points: DataFrame) -> DataFrame:
    """Set each point's `core` to its own ID, as `with_cores` does for unclustered points."""
    return points.withColumn("core", F.col("point"))


def is_in_core() -> Column:
    """Return whether a point belongs to a shared core, indicated by a negative `core` ID."""
    return F.col("core") < 0


def count_links_within_cores(points: DataFrame) -> DataFrame:
    """Return each core member's `links` (other members' `copies`) and `root` (minimum `twin`)."""
    members = points.where(is_in_core()).select("point", "twin", "copies", "core")
    totals = members.groupBy("core").agg(
        F.sum("copies").alias("all"), F.min("twin").alias("root")
    )
    links = (F.col("all") - F.col("copies")).alias("links")
    return salted_join(members, totals, ["core"], ["point"]).select(
        "point", "twin", "root", links
    )


def _compute_centroids(members: DataFrame) -> DataFrame:
    """Sum the unit vectors for each `leader` into an unnormalised centroid column, `centre`."""

    @F.arrow_udf("array<double>")
    def normalise_vectors(vectors: pa.Array) -> pa.Array:
        return to_list_array(
            [_l2_normalise(vector) for vector in to_numpy_views(vectors)], np.float64
        )

    return (
        members.select(
            "leader", F.posexplode(normalise_vectors("embedding")).alias("axis", "part")
        )
        .groupBy("leader", "axis")
        .agg(F.sum("part").alias("total"))
        .groupBy("leader")
        .agg(
            F.sort_array(F.collect_list(F.struct("axis", "total")))["total"].alias(
                "centre"
            )
        )
    )


def _l2_normalise(vector: np.ndarray) -> np.ndarray:
    scaled = vector.astype(np.float64) / np.abs(vector).max()
    return scaled / np.linalg.norm(scaled)
