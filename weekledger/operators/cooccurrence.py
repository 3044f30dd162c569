"""Exact linking of frequently co-occurring items without enumerating all pairs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekledger.operators.components import component_roots
from weekledger.operators.ordered import running_count, slice_in_order
from weekledger.operators.salting import salted_join
from weekledger.sources.scratch import materialize

CHUNK_ITEMS = 200


def cooccurrence_links(occurrences_df: DataFrame, min_shared: int) -> DataFrame:
    """Return edges with the same connected components as the graph of all matching item pairs.

    `occurrences_df` has two non-null columns, item and group; duplicate rows are ignored. Two
    items match if they share at least `min_shared` groups and at least half of each item's groups.
    Many shared groups must then be among both items' smallest, so only those are searched (prefix
    filtering).

    Each item is first compared with one representative per group, which resolves dense clusters
    with one pair per item. Any pairs left unconnected are then compared in chunks.
    """
    distinct_df = materialize(occurrences_df.toDF("item", "group").distinct())
    totals_df = distinct_df.groupBy("item").agg(F.count("*").alias("total"))
    memberships_df = materialize(
        salted_join(
            distinct_df,
            totals_df.where(totals_df.total >= min_shared),
            ["item"],
            ["group"],
        )
    )
    prefix_df = materialize(_apply_prefix_filter(memberships_df, min_shared))

    representative = F.min_by(
        _member_struct(), F.struct(F.xxhash64("item"), "item")
    ).alias("other")
    pairs_df = salted_join(
        prefix_df, prefix_df.groupBy("group").agg(representative), ["group"], ["item"]
    )
    roots_df = component_roots(
        _verify_candidate_pairs(pairs_df, memberships_df, min_shared)
    ).toDF("item", "root")
    return roots_df.union(
        _verify_candidate_pairs(
            _find_unconnected_pairs(prefix_df, roots_df), memberships_df, min_shared
        )
    )


def _member_struct() -> Column:
    return F.struct("total", "item")


def _required_overlap(total: Column, min_shared: int) -> Column:
    return F.greatest(F.lit(min_shared), F.ceil(total / 2))


def _skipped_group_count(total: Column, min_shared: int) -> Column:
    """Return how many of an item's largest groups to skip, always below its required overlap."""
    return F.greatest(F.lit(min_shared - 1), F.floor(total / 4))


def _apply_prefix_filter(memberships_df: DataFrame, min_shared: int) -> DataFrame:
    """Add the group `size`, drop singleton groups and skip each item's largest groups."""
    group_sizes_df = (
        memberships_df.groupBy("group")
        .agg(F.count("*").alias("size"))
        .where(F.col("size") > 1)
    )
    joined_df = salted_join(
        memberships_df, group_sizes_df, ["group"], ["item"]
    ).withColumn("rank", -F.col("size"))
    ranked_df = (
        slice_in_order(joined_df, ["item"], ["rank", "group"])
        .scan(place=running_count())
        .rows
    )
    return ranked_df.where(
        F.col("place") > _skipped_group_count(F.col("total"), min_shared)
    ).drop("rank", "place")


def _find_unconnected_pairs(members: DataFrame, roots_df: DataFrame) -> DataFrame:
    """Return each (`item`, `other`) pair from different components once per shared group."""
    labelled_df = salted_join(members, roots_df, ["item"], ["group"], "left")
    labelled_df = materialize(
        labelled_df.withColumn("root", F.coalesce("root", "item"))
    )
    dominant_root = F.max_by("root", F.struct("count", "root")).alias("main")
    dominant_roots_df = (
        labelled_df.groupBy("group", "root").count().groupBy("group").agg(dominant_root)
    )
    minority_df = materialize(
        salted_join(labelled_df, dominant_roots_df, ["group"], ["item"]).where(
            "root != main"
        )
    )

    def is_candidate(other: Column) -> Column:
        is_canonical_order = (other["root"] == F.col("main")) | (
            other["member"] > _member_struct()
        )
        return (other["root"] != F.col("root")) & is_canonical_order

    chunk_id = F.pmod(F.xxhash64("item"), F.ceil(F.col("size") / CHUNK_ITEMS))
    chunk_members = F.collect_list(
        F.struct("root", _member_struct().alias("member"))
    ).alias("others")
    joined_df = salted_join(
        minority_df,
        labelled_df.groupBy("group", chunk_id).agg(chunk_members),
        ["group"],
        ["item"],
    )
    return joined_df.withColumn(
        "other", F.explode(F.filter("others", is_candidate)["member"])
    )


def _verify_candidate_pairs(
    pairs_df: DataFrame, memberships_df: DataFrame, min_shared: int
) -> DataFrame:
    """Return the pairs that meet the required overlap, counted over all groups of the rarer item.

    All items skip groups in the same order, so the prefix filter undercounts a pair's overlap by
    at most the number of groups its more frequent item skips. This bound prunes incidental pairs
    before their groups are looked up.
    """
    rare = F.least(_member_struct(), "other")
    common = F.greatest(_member_struct(), "other")
    min_overlap = _required_overlap(F.col("most"), min_shared)
    max_skipped = _skipped_group_count(F.col("most"), min_shared)
    candidates_df = materialize(
        pairs_df.where(F.col("item") != F.col("other.item"))
        .where(rare["total"] >= _required_overlap(common["total"], min_shared))
        .select(rare["item"], common["item"], common["total"])
        .toDF("item", "partner", "most")
        .groupBy("item", "partner", "most")
        .count()
        .where(F.col("count") + max_skipped >= min_overlap)
    )
    if candidates_df.isEmpty():
        return candidates_df.select("item", "partner")
    partner_groups_df = memberships_df.select(F.col("item").alias("partner"), "group")
    return (
        salted_join(memberships_df, candidates_df.drop("count"), ["item"], ["group"])
        .join(partner_groups_df, ["partner", "group"], "left_semi")
        .groupBy("item", "partner", "most")
        .count()
        .where(F.col("count") >= min_overlap)
        .select("item", "partner")
    )
