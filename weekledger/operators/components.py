"""Connected components using alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It
never increases the edge count, and shortens paths geometrically rather than one edge at a time.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekledger.operators.salting import salted_join
from weekledger.sources.scratch import materialize


def component_roots(pairs_df: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to `root`, the smallest node in its component.

    Root nodes have no row of their own in the result.
    """
    edges_df = _normalise_edges(pairs_df, *pairs_df.columns)
    while not _is_star_forest(edges_df):
        edges_df = _small_star(_large_star(edges_df))
    return edges_df.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _normalise_edges(pairs_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    endpoints = [
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    ]
    return materialize(
        pairs_df.where(F.col(src_col) != F.col(dst_col)).select(*endpoints).distinct()
    )


def _min_lower_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours_df = _min_lower_neighbours(edges_df).withColumnRenamed("high", "low")
    joined_df = salted_join(edges_df, min_neighbours_df, ["low"], ["high"], "left")
    return _normalise_edges(
        joined_df.withColumn("least", F.coalesce("least", "low")), "high", "least"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the smallest of them."""
    joined_df = salted_join(
        edges_df, _min_lower_neighbours(edges_df), ["high"], ["low"]
    )
    node_to_reconnect = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return _normalise_edges(
        joined_df.withColumn("moved", node_to_reconnect), "moved", "least"
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints_df = edges_df.unpivot([], ["high", "low"], "end", "node")
    is_unconverged = F.bool_or(F.col("end") == "high") & (F.count("*") > 1)
    return (
        endpoints_df.groupBy("node")
        .agg(is_unconverged.alias("unsettled"))
        .where("unsettled")
        .isEmpty()
    )
