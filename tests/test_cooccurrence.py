"""Tests for co-occurrence links against a brute-force pairwise comparison."""

from itertools import combinations
from random import Random

from tests.building import create_df
from tests.comparing import collect_rows
from weekledger.operators import cooccurrence
from weekledger.operators.components import component_roots


def test_cooccurrence_components_match_brute_force(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(cooccurrence, "CHUNK_ITEMS", 4)
    rng = Random(3)
    item_groups = [
        set(rng.sample(range(start, start + 20), rng.randint(1, 11)))
        | set(rng.sample(range(-3, 0), rng.randint(0, 2)))
        for start in range(0, 800, 20)
        for _ in range(8)
    ]
    item_groups += [set(range(-3, 800)), set(range(402)), set(range(399, 800))]
    item_groups += [{-3, -2, -1}] * 40
    pairs = [
        (item_a, item_b)
        for (item_a, groups_a), (item_b, groups_b) in combinations(
            enumerate(item_groups), 2
        )
        if len(groups_a & groups_b) >= max(3, len(groups_a) / 2, len(groups_b) / 2)
    ]
    rows = [
        (item, group) for item, groups in enumerate(item_groups) for group in groups
    ]
    links_df = cooccurrence.cooccurrence_links(
        create_df(spark, "item long, group long", rows + rows[::3]), 3
    )
    expected = collect_rows(
        component_roots(create_df(spark, "one long, other long", pairs))
    )
    assert len({root for _, root in expected}) > 20
    assert collect_rows(component_roots(links_df)) == expected
