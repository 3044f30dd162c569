"""Test generic operators against native Spark or brute-force results on skewed input."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.building import parse_timestamp, create_df
from tests.comparing import assert_same_rows, collect_rows, collect_values
from weekledger import tuning
from weekledger.operators import ordered
from weekledger.operators.absorption import absorption_probabilities
from weekledger.operators.as_of import as_of_join
from weekledger.operators.components import component_roots
from weekledger.operators.merge import upsert
from weekledger.operators.percentiles import exact_percentiles
from weekledger.operators.repeats import find_duplicate_candidates
from weekledger.operators.salting import salt_counts, salted_join
from weekledger.operators.series import fill_gaps
from weekledger.operators.spelling import suggest_corrections


@pytest.fixture(scope="module")
def skewed(spark):
    """Return 2000 rows where about half have the key 'hot' and about a fifth have a null key."""
    rng = Random(1)
    keys = ["hot"] * 50 + [None] * 20 + [f"k{i}" for i in range(30)]
    rows = [
        (i, rng.choice(keys), rng.choice([0, 0, 0, i]), rng.randint(-5, 5))
        for i in range(2000)
    ]
    return create_df(spark, "id bigint, key string, time int, value int", rows)


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("min_slice_rows", [1, 10_000])
def test_sliced_windows_match_native_windows(skewed, configure, keys, min_slice_rows):
    configure({tuning.MIN_SLICE_ROWS: min_slice_rows})
    value = F.col("value")
    sparse_id = F.when(F.col("id") % 400 == 7, F.col("id"))
    row_filter = (F.col("time") == 0) | (F.col("id") > 1900)
    sliced = (
        ordered.slice_in_order(skewed, keys, ["time", "id"])
        .scan(sum=ordered.running_sum(value), all=ordered.total(value))
        .scan(rare=ordered.last_non_null(sparse_id))
        .where(row_filter)
        .scan(before=ordered.previous(value), after=ordered.lead_value(value))
    )
    window = Window.partitionBy(*keys).orderBy("time", "id")
    expected_df = (
        skewed.withColumn("sum", F.sum(value).over(window))
        .withColumn("all", F.sum(value).over(Window.partitionBy(*keys)))
        .withColumn("rare", F.last(sparse_id, True).over(window))
        .where(row_filter)
        .withColumns(
            {"before": F.lag(value).over(window), "after": F.lead(value).over(window)}
        )
    )
    assert_same_rows(sliced.rows, expected_df)


def test_hot_key_is_split_despite_tied_timestamps(skewed, as_if_large):
    sliced_df = ordered.slice_in_order(skewed, ["key"], ["time", "id"]).sliced
    slice_sizes = collect_values(
        sliced_df.groupBy("key", sliced_df.columns[-1]).count(), "count"
    )
    assert sum(slice_sizes) == 2000
    assert max(slice_sizes) < 2000 / 12


def test_plan_stays_small_with_thousands_of_slices(skewed, configure, capsys):
    configure({tuning.MIN_SLICE_ROWS: 1, "spark.sql.shuffle.partitions": 1000})
    numbered = ordered.slice_in_order(skewed, [], ["id"]).scan(
        place=ordered.running_count()
    )
    chained_df = (
        numbered.where(F.col("place") > 1).scan(again=ordered.running_count()).rows
    )
    chained_df.explain()
    assert len(capsys.readouterr().out) < 50_000
    assert collect_values(chained_df, "again", "id") == list(range(1, 2000))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti", "full"])
def test_salted_join_matches_unsalted_join(spark, skewed, as_if_large, how):
    lookup_rows = [("hot", 1), ("hot", 2), ("k1", 3), (None, 4), ("unused", 5)]
    lookup_df = create_df(spark, "key string, found int", lookup_rows)
    salted_df = salted_join(skewed, lookup_df, ["key"], ["id"], how)
    assert_same_rows(salted_df, skewed.join(lookup_df, "key", how))


def test_salted_join_spreads_hot_key_across_partitions(
    spark, skewed, configure, as_if_large
):
    configure({"spark.sql.adaptive.enabled": "false"})
    joined_df = salted_join(
        skewed, create_df(spark, "key string", [("hot",)]), ["key"], ["id"]
    )
    partition_counts = collect_values(
        joined_df.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert max(partition_counts) < sum(partition_counts) / 2


@pytest.mark.parametrize("partitions", [8, 20_000])
def test_salt_counts_scale_with_key_frequency(spark, configure, partitions):
    configure({"spark.sql.shuffle.partitions": partitions})
    assert salt_counts(spark.range(900), "id") == {}
    assert salt_counts(spark.range(90_000), "id") == {}
    key_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 9 = 1 THEN -2 ELSE id END AS key"
    salts_per_key = salt_counts(spark.range(90_000).selectExpr(key_expr), "key")
    assert list(salts_per_key) == [-1, -2]
    assert salts_per_key[-1] / salts_per_key[-2] == pytest.approx(3, rel=0.2)


def test_upsert_spreads_identical_target_rows_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    target_df = spark.range(3200, numPartitions=32).selectExpr(
        "'hot' AS key", "0 AS version"
    )
    source_df = create_df(spark, "key string, version int", [("hot", 1)])
    merged_df = upsert(target_df, source_df, ["key"], keep=[])
    partition_counts = collect_rows(
        merged_df.groupBy(F.spark_partition_id(), "action").count(), "action", "count"
    )
    assert sum(count for _, count in partition_counts) == 3200
    assert all(
        action == "updated" and count < 2000 for action, count in partition_counts
    )


@pytest.mark.parametrize("max_broadcast_rows", [0, 1000])
def test_duplicate_candidates_are_rows_with_duplicate_keys(
    skewed, configure, max_broadcast_rows
):
    configure({tuning.MAX_BROADCAST_ROWS: max_broadcast_rows})
    rows = skewed.collect()
    key_counts = Counter((row.key, row.time) for row in rows)
    candidates_df = find_duplicate_candidates(skewed, ["key", "time"], "id")
    assert collect_values(candidates_df, "id") == [
        row.id for row in rows if key_counts[row.key, row.time] > 1
    ]


def test_exact_percentiles_use_nearest_rank(skewed, as_if_large):
    percentiles = {"p1": 1, "p50": 50, "p99": 99, "top": 100}
    times_by_key = defaultdict(list)
    for row in skewed.collect():
        times_by_key[row.key].append(row.time)
    result_df = exact_percentiles(
        skewed.groupBy("key", "time").count(), ["key"], ["time"], percentiles
    )
    assert {key: values for key, *values in result_df.collect()} == {
        key: [
            sorted(times)[math.ceil(len(times) * pct / 100) - 1]
            for pct in percentiles.values()
        ]
        for key, times in times_by_key.items()
    }


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_matches_nearest_row(spark, as_if_large, forward):
    rng = Random(2)

    def generate_rows(count: int) -> list[tuple]:
        times = [
            parse_timestamp("2024-03-10") + timedelta(minutes=10 * step)
            for step in range(40)
        ]
        keys = ["hot", "hot", "hot", "other", None]
        return [
            (row_id, rng.choice(keys), rng.choice(times)) for row_id in range(count)
        ]

    def find_nearest_id(key, ts):
        candidates = [
            (abs(right_ts - ts), -right_id)
            for right_id, right_key, right_ts in right_rows
            if key is not None
            and right_key == key
            and (right_ts >= ts if forward else right_ts <= ts)
        ]
        return -min(candidates)[1] if candidates else None

    left_rows = generate_rows(300)
    right_rows = generate_rows(40)
    joined_df = as_of_join(
        create_df(spark, "id bigint, key string, asked_at timestamp_ntz", left_rows),
        create_df(spark, "match bigint, key string, seen_at timestamp_ntz", right_rows),
        ["key"],
        ("asked_at", "id"),
        ("seen_at", "match"),
        forward,
    )
    assert collect_values(joined_df, "match", "id") == [
        find_nearest_id(key, ts) for _, key, ts in left_rows
    ]


@pytest.mark.parametrize(
    ("longest_gap", "counts"), [(None, [4, 0, 0, 6, 0, 0]), (1, [4, 0, 6, 0])]
)
def test_fill_gaps_starts_at_first_row(spark, longest_gap, counts):
    rows = [("a", date(2024, 1, 2), 4), ("a", date(2024, 1, 5), 6)]
    series_df = create_df(spark, "key string, day date, count int", rows)
    filled_df = fill_gaps(series_df, ["key"], "day", date(2024, 1, 7), 1, longest_gap)
    assert collect_values(filled_df, "count", "day") == counts


def test_connected_components_handle_long_chains_and_large_stars(spark):
    rng = Random(3)
    nodes = rng.sample(range(1000), 300)
    chain = nodes[:100]
    star = nodes[100:290]
    ring = nodes[290:]
    edges = [*zip(chain, chain[1:]), *zip(ring, ring[1:] + ring[:1]), (5000, 5000)]
    edges += [(max(star), node) for node in star] * 2
    roots_df = component_roots(create_df(spark, "one int, other int", edges))
    assert collect_rows(roots_df) == sorted(
        (node, min(group))
        for group in (chain, star, ring)
        for node in group
        if node != min(group)
    )


@pytest.mark.parametrize("max_matrix_states", [1000, 9])
def test_absorption_probabilities_match_fixed_point_iteration(spark, max_matrix_states):
    rng = Random(4)
    states = [f"s{i}" for i in range(12)]
    transitions = {
        (state, rng.choice([*states, "goal", None])): rng.randint(1, 9)
        for state in states * 2
    }
    transitions |= {
        ("s0", "trap"): 1,
        ("trap", "pit"): 2,
        ("pit", "trap"): 1,
        ("pit", None): 1,
    }
    outgoing_weights = Counter()
    for (source, _), weight in transitions.items():
        outgoing_weights[source] += weight
    expected = {"goal": 1.0}
    for _ in range(5000):
        updated = defaultdict(float, goal=1.0)
        for (source, target), weight in transitions.items():
            updated[source] += (
                weight / outgoing_weights[source] * expected.get(target, 0)
            )
        expected = updated

    rows = [(*pair, weight) for pair, weight in transitions.items()]
    transitions_df = create_df(
        spark, "source string, target string, weight bigint", rows
    )
    probabilities = dict(
        absorption_probabilities(transitions_df, "goal", max_matrix_states).collect()
    )
    assert probabilities == pytest.approx(expected, abs=1e-12)
    assert probabilities["trap"] == probabilities["pit"] == 0


def _edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_costs, costs = costs, [i]
        for target_char, diagonal, upper in zip(target, prev_costs, prev_costs[1:]):
            costs.append(
                min(diagonal + (source_char != target_char), upper + 1, costs[-1] + 1)
            )
    return costs[-1]


@pytest.mark.parametrize(
    ("letters", "per_stem"), [("ab", 2), ("ab", 12), ("aü\t\U0001f600", 6)]
)
def test_spelling_suggestions_match_brute_force(spark, letters, per_stem):
    rng = Random(5)

    def add_typos(word: str) -> str:
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(word))
            word = (
                word[:pos]
                + rng.choice(["", *letters])
                + word[pos + rng.randint(0, 1) :]
            )
        return word

    stems = [
        "".join(rng.choices(letters, k=rng.randint(1, 20)))
        for _ in range(240 // per_stem)
    ]
    counts = {add_typos(stem): rng.randint(1, 4) for stem in stems * per_stem}
    expected = {}
    for word, count in counts.items():
        more_frequent = [other for other in counts if counts[other] > count]
        ranked = sorted(
            (-counts[other], _edit_distance(word, other), other)
            for other in more_frequent
        )
        if close_matches := [candidate for candidate in ranked if candidate[1] <= 2]:
            expected[word] = close_matches[0][1:]

    suggestions = suggest_corrections(
        create_df(spark, "word string, count bigint", counts.items())
    ).collect()
    assert {row.word: (row.distance, row.suggestion) for row in suggestions} == expected


def test_long_words_are_compared_without_truncation(spark):
    word = "ab" * 2500
    counts = [(word, 9), (f"x{word[:-1]}", 1), (f"x{word}yz", 1)]
    suggestions_df = suggest_corrections(
        create_df(spark, "word string, count bigint", counts)
    )
    assert collect_rows(suggestions_df, "word", "suggestion", "distance") == [
        (counts[1][0], word, 2)
    ]
