"""Tests for source mixing against hand-computed targets and sequential systematic sampling."""

import math
from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_rows
from tests.llm.corpora import table
from weekledger.llm import plans
from weekledger.llm.mixing import assign_cyclic_weights, mix_sources, plan_mix

WEIGHTS_SCHEMA = "source string, weight double"


def group_by_source(rows) -> dict[str, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[row.source].append(row)
    return groups


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sources = [None, "😀", "￿", "b", "a9", "a10", "B", "", "b"]
    weights_df = assign_cyclic_weights(
        table(spark, "source string", zip(sources)), (5, 2, 1)
    )
    sorted_sources = ["", "B", "a10", "a9", "b", "￿", "😀", None]
    assert dict(weights_df.collect()) == dict(zip(sorted_sources, [5, 2, 1] * 3))


def test_excess_from_capped_sources_is_redistributed_iteratively(spark):
    sizes = {
        "tiny": 10,
        "small": 100,
        "big": 490,
        None: 300,
        "unwanted": 100,
        "hollow": 0,
    }
    docs = table(spark, "source string, n long, doc_id long", sizes.items())
    weights_df = table(
        spark,
        WEIGHTS_SCHEMA,
        {"tiny": 5, "small": 2, "big": 2, None: 1, "hollow": 9}.items(),
    )
    targets = dict(
        plan_mix(docs, weights_df, F.col("n")).select("source", "target").collect()
    )
    capped_targets = {"tiny": 30, "small": 300, "unwanted": 0, "hollow": 0}
    assert targets == pytest.approx(
        capped_targets | {"big": 670 * 2 / 3, None: 670 / 3}
    )


def test_systematic_sampling_uses_one_offset_regardless_of_partitioning(
    spark, configure, as_if_large
):
    rng = Random(0)
    sources = ["hot"] * 6 + ["a", "a", "b", None]
    rows = [
        (n, rng.choice(sources), rng.choice([7, rng.randint(0, 900)]))
        for n in range(3000)
    ]
    docs = table(spark, "doc_id long, source string, n long", rows)
    weights_df = table(
        spark, WEIGHTS_SCHEMA, [("hot", 1), ("a", 2), ("b", 9), (None, 1)]
    )
    plan_df = plan_mix(docs, weights_df, F.col("n"))
    hashed_rows = plan_df.withColumn("draw", F.xxhash64(F.lit(0), "doc_id")).collect()
    for group in group_by_source(
        sorted(hashed_rows, key=lambda row: (row.n, row.draw))
    ).values():
        rate = group[0].target / group[0].source_size
        cumulative_copies = 0
        deviations = [0]
        for rank, row in enumerate(group, 1):
            assert math.floor(rate) <= row.copies <= min(math.ceil(rate), 3)
            cumulative_copies += row.copies
            deviations.append(cumulative_copies - rank * rate)
        assert max(deviations) - min(deviations) < 1
        assert abs(sum(row.copies * row.n for row in group) - group[0].target) <= 900

    configure({"spark.sql.shuffle.partitions": 3})
    assert collect_rows(
        plan_mix(docs.repartition(5), weights_df, F.col("n"))
    ) == collect_rows(plan_df)
    assert collect_rows(plan_mix(docs, weights_df, F.col("n"), seed=1)) != collect_rows(
        plan_df
    )


def test_preserves_input_columns_for_edge_case_rows(spark):
    null_source_rows = [(None, None, "a\xa0b\tc", "x", 1)] * 2
    null_source_rows += [(1, None, None, "y", 2), (2, None, "", "z", 3)]
    long_row = (3, "s", "word " * 300_000, "w", 4)
    schema = "doc_id long, source string, text string, size string, row int"
    docs = table(spark, schema, [*null_source_rows, long_row])
    weights_df = table(spark, WEIGHTS_SCHEMA, [(None, 1)])
    mixed_df = mix_sources(docs, weights_df)
    assert mixed_df.dtypes == docs.dtypes
    assert collect_rows(mixed_df) == [row for row in null_source_rows for _ in range(3)]
    assert collect_rows(plan_mix(docs, weights_df), "row", "size") == [
        (1, 2),
        (1, 2),
        (2, 0),
        (3, 0),
        (4, 300_000),
    ]
    assert (
        mix_sources(docs.limit(0), assign_cyclic_weights(docs.limit(0), [1])).collect()
        == []
    )


def test_mix_plan_samples_each_source_close_to_target(spark, medium_dir):
    texts = dict(
        collect_rows(plans.read_table(spark, medium_dir, "documents"), "doc_id", "text")
    )
    rows = plans.source_mix(spark, medium_dir).collect()
    sizes = {doc_id: len(text.encode().split()) for doc_id, text in texts.items()}
    assert sorted((row.doc_id, row.size) for row in rows) == sorted(sizes.items())
    groups = group_by_source(rows).values()
    assert sum(group[0].target for group in groups) == pytest.approx(
        sum(sizes.values())
    )
    for group in groups:
        assert group[0].source_size == sum(row.size for row in group)
        sampling_error = abs(sum(row.taken for row in group) - group[0].target)
        assert sampling_error <= max(row.size for row in group)
