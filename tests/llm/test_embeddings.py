"""Tests for near-duplicate vector detection against a brute-force all-pairs reference."""

import math

import numpy as np
import pytest

from tests.comparing import collect_rows
from tests.llm.corpora import reference_connected_components, table
from weekledger.llm import embeddings
from weekledger.llm.cores import with_cores
from weekledger.llm.embeddings import Hyperplanes, find_near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_near_duplicates(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    roots = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (i, adjacency[i].sum() - 1, roots[i], roots[i] == i)
        for i in range(len(vectors))
    ]


def create_vectors_df(spark, vectors: np.ndarray, labels: np.ndarray):
    return table(
        spark, SCHEMA, zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    )


def test_duplicates_clusters_and_chains_match_brute_force(spark, as_if_large):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(3, 24))
    chain = np.zeros((12, 24))
    chain[:, 0], chain[:, 1] = np.cos(np.arange(12) * 0.3), np.sin(np.arange(12) * 0.3)
    tight_cluster = centroids[0] + rng.normal(size=(200, 24)) * 0.02
    loose_cluster = centroids[1] + rng.normal(size=(60, 24)) * 0.3
    groups = [
        chain,
        tight_cluster,
        loose_cluster,
        np.tile(centroids[2], (250, 1)),
        rng.normal(size=(100, 24)),
    ]
    labels = np.r_[np.zeros(12, int), rng.choice([0, 0, 0, 1], 610)]
    permutation = rng.permutation(len(labels))
    vectors = np.concatenate(groups)[permutation]
    labels = labels[permutation]
    vectors_df = create_vectors_df(spark, vectors, labels)
    result_df = find_near_duplicate_vectors(
        vectors_df, recall=0.99997, chunk_vectors=32
    )
    assert collect_rows(result_df) == brute_force_near_duplicates(vectors, labels)


def test_dense_cluster_is_linked_without_pairwise_comparison(spark, monkeypatch):
    rng, row_counts = np.random.default_rng(2), []
    dense_cluster = rng.normal(size=64) + rng.normal(size=(3000, 64)) * 0.05
    vectors = np.r_[dense_cluster, rng.normal(size=(100, 64))]
    labels = np.zeros(3100, int)
    original_map_groups = embeddings.map_groups

    def map_groups_spy(df, *args):
        row_counts.append(df.count())
        return original_map_groups(df, *args)

    monkeypatch.setattr(embeddings, "map_groups", map_groups_spy)
    result_df = find_near_duplicate_vectors(
        create_vectors_df(spark, vectors, labels), chunk_vectors=32
    )
    roots = [0] * 3000 + list(range(3000, 3100))
    assert collect_rows(result_df) == [
        (vec_id, 2999 * (vec_id < 3000), root, root == vec_id)
        for vec_id, root in enumerate(roots)
    ]
    assert sum(row_counts) < 10 * len(vectors)


def test_core_radius_is_half_the_threshold_angle(spark):
    angles = math.acos(0.93) * np.array([0, 0.4999, -0.4999, 0.5001, -0.5001, 0])
    norms = [1, 1e300, 1e-300, 1, 1, 1]
    vectors = [
        [norm * math.cos(angle), norm * math.sin(angle)]
        for norm, angle in zip(norms, angles)
    ]
    points_df = table(spark, "point long, embedding array<double>", enumerate(vectors))
    leaders_df = table(
        spark, "point long, leader long", [(point, 3) for point in range(5)]
    )
    cores = collect_rows(with_cores(points_df, leaders_df, 0.93), "point", "core")
    assert cores == [(0, -4), (1, -4), (2, -4), (3, 3), (4, 4), (5, 5)]


def test_finds_pairs_at_threshold_without_false_positives(spark):
    rng, vectors = np.random.default_rng(1), []
    for cosine in [0.930001, 0.929999] * 500:
        base, orthogonal = np.linalg.qr(rng.normal(size=(64, 2)))[0].T
        vectors += [base, cosine * base + math.sqrt(1 - cosine**2) * orthogonal]
    result_df = find_near_duplicate_vectors(
        create_vectors_df(spark, np.array(vectors), np.zeros(2000, int))
    )
    n_links = np.array(collect_rows(result_df, "vec_id", "n_links"))[:, 1].reshape(
        -1, 4
    )
    assert (
        n_links[:, :2].mean() >= 0.99
        and n_links.max() == 1
        and not n_links[:, 2:].any()
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors, 100)]
    rows += [
        (1, [1.0, 0.0], 1),
        (1, [1.0, 0.0], 1),
        (2, [1e300, -0.0], 1),
        (3, [1.0, 0.0, 0.0], 1),
    ]
    rows += [(4, [1.0, 0.0], None), (5, [1.0, 0.0], None), (None, [1.0, 0.0], 1)]
    vectors_df = table(spark, f"{SCHEMA}, point int, twin int", rows)
    assert collect_rows(find_near_duplicate_vectors(vectors_df)) == [
        (None, 0, None, True),
        (1, 2, 1, True),
        (1, 2, 1, True),
        (2, 2, 1, False),
        *[(vec_id, 0, vec_id, True) for vec_id in (3, 4, 5, *range(100, 112))],
    ]
    assert find_near_duplicate_vectors(vectors_df.limit(0)).collect() == []


@pytest.mark.parametrize("count", [0, 10**4, 10**10])
def test_tuned_hyperplanes_meet_target_recall_across_input_sizes(count):
    hyperplanes = Hyperplanes.tuned(count, 0.93, 0.999, seed=0)
    collision_prob = (1 - math.acos(0.93) / math.pi) ** hyperplanes.bits
    assert (
        2**hyperplanes.bits >= count
        and (1 - collision_prob) ** hyperplanes.tables <= 0.001
    )
