"""Mix sources to target weights using systematic sampling.

A document's expected number of copies is its source's target divided by its source's size. Within
a source, a prefix sum turns these into consecutive intervals, shifted by one random offset, and a
document is sampled once per integer in its interval. Its number of copies is therefore always the
expected value rounded down or up. Documents are ordered by size, which keeps the words sampled
from a source within its largest document's size of the target.

Prefix sums run over slices of bounded size, so a skewed source is spread over many tasks.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekledger.llm.staging import stage
from weekledger.llm.texts import digest, size_or_word_count
from weekledger.operators import ordered
from weekledger.operators.salting import lookup_join

_ADDED_COLUMNS = ("size", "source_size", "target", "copies")
_MIN_SLICE_ROWS = 100
# Decimal sums are exact, so the result doesn't depend on slice boundaries.
_DECIMAL_TYPE = "decimal(20,12)"


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `cycle`, in code point order, nulls last."""
    sources = docs.select("source", F.isnull("source").alias("is_last")).distinct()
    slices = ordered.slice_in_order(sources, [], ["is_last", "source"])
    weight = F.lit([float(weight) for weight in cycle])[
        (F.col("number") - 1) % len(cycle)
    ]
    return slices.scan(number=ordered.running_count()).rows.select(
        "source", weight.alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    fraction: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add each row's `size`, its `source_size`, the source's `target`, and the `copies` to sample.

    `size` defaults to the word count of `text`; null counts as 0. `fraction` of the total size is
    allocated in proportion to the `weight` of each `source` in `weights`. Targets are capped at
    `max_repeats` times the source's size, and the excess is redistributed by weight.

    Null is treated as a regular source. A source without a positive weight or size is not sampled.
    Ties in size are broken by a hash of `doc_id`, and duplicate rows are separate documents. The
    result is deterministic for a given input and `seed`. Existing columns with the added names are
    replaced.
    """
    plan = _build_mix_plan(docs, weights, size, fraction, max_repeats, seed)
    input_columns = [
        F.col("row")[name].alias(name) for name in docs.drop(*_ADDED_COLUMNS).columns
    ]
    return plan.select(*input_columns, *_ADDED_COLUMNS)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    fraction: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each row as many times as `plan_mix` samples it, with its columns unchanged."""
    plan = _build_mix_plan(docs, weights, size, fraction, max_repeats, seed)
    exploded_copies = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return plan.select("row", exploded_copies).select("row.*")


def _source_key() -> Column:
    """Return a fixed-width, non-null join key for `source`."""
    return digest(F.to_json(F.array("source"))).alias("key")


def _build_mix_plan(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | None,
    fraction: float,
    max_repeats: int,
    seed: int,
) -> DataFrame:
    if fraction < 0 or max_repeats < 1:
        raise ValueError("share must not be negative, and max_repeats must be positive")
    rows = docs.select(
        F.struct("*").alias("row"),
        _source_key(),
        size_or_word_count(size).alias("size"),
        F.xxhash64(F.lit(seed), "doc_id").alias("draw"),
        F.xxhash64(F.to_json(F.struct("*"))).alias("content"),
        F.monotonically_increasing_id().alias("copy"),
    )
    sort_keys = ["size", "draw", "content", "copy"]
    slices = ordered.slice_in_order(rows, ["key"], sort_keys, _MIN_SLICE_ROWS)
    source_sizes = slices.rows.groupBy("key").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy(_source_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    targets = _compute_source_targets(
        stage(source_sizes.join(source_weights, "key", "left")), fraction, max_repeats
    )

    sampling_rate = F.least(
        F.coalesce(F.try_divide("target", "source_size"), F.lit(0)), F.lit(max_repeats)
    )
    expected_copies = sampling_rate.cast(_DECIMAL_TYPE)
    with_targets = replace(
        slices, sliced=lookup_join(slices.sliced, targets, ["key"], ["copy"])
    )
    cumulative = with_targets.scan(through=ordered.running_sum(expected_copies)).rows
    offset = (F.pmod(F.xxhash64(F.lit(seed), "key"), 10**9) / 10**9).cast(_DECIMAL_TYPE)
    end = F.col("through") + offset
    return cumulative.withColumn(
        "copies", (F.floor(end) - F.floor(end - expected_copies)).cast("long")
    )


def _compute_source_targets(
    sources: DataFrame, fraction: float, max_repeats: int
) -> DataFrame:
    """Compute each source's `target` by water-filling.

    The allocation per unit of weight is raised until uncapped sources absorb the remaining budget.
    """
    weight = F.greatest("weight", F.lit(0.0))
    cap = F.col("source_size") * max_repeats
    level = 0.0
    while True:
        is_capped = level * weight >= cap
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_level = (
            (fraction * total_size - (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn("target", F.least(level * weight, cap)).drop(
                "weight"
            )
        level = next_level
