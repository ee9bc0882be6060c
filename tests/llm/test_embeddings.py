"""Tests for NN-descent against brute-force pairwise cosine similarity."""

import numpy as np
import pytest

from chartstate.llm import neighbours, queries
from chartstate.llm.embeddings import find_near_duplicates
from chartstate.llm.neighbours import SearchConfig
from tests.llm.support import read_table_rows, table, with_extra_columns
from tests.support import collect_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def build_adjacency_matrix(vectors, labels, threshold):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    candidate_mask = (labels[:, None] == labels) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    return candidate_mask & (unit_vectors @ unit_vectors.T >= threshold)


def reference_clusters(adjacency):
    cluster_ids = np.arange(len(adjacency))
    while (
        (min_ids := np.where(adjacency, cluster_ids, cluster_ids[:, None]).min(axis=1))
        < cluster_ids
    ).any():
        cluster_ids = np.minimum(cluster_ids, min_ids)
    return [
        (n, adjacency[n].sum(), cluster_ids[n], cluster_ids[n] == n)
        for n in range(len(adjacency))
    ]


def collect_clusters(result):
    return collect_rows(result.classes.drop("representative"))


def make_vectors_df(spark, vectors, labels):
    return table(
        spark,
        VECTOR_SCHEMA,
        zip(range(len(vectors)), vectors.tolist(), labels.tolist()),
    )


def test_clusters_pairs_chains_exact_duplicates_and_oversized_groups(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "TILE", 32)
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(300, 24))
    angles = np.arange(8)[:, None] * 0.3
    chain = np.cos(angles) * np.eye(24)[0] + np.sin(angles) * np.eye(24)[1]
    near_duplicates = base_vectors[:40] + 0.1 * rng.normal(size=(40, 24))
    cluster = base_vectors[50] + 0.13 * rng.normal(size=(200, 24))
    vectors = rng.permutation(
        np.vstack(
            [
                base_vectors,
                chain,
                near_duplicates,
                cluster,
                cluster[:5],
                base_vectors[60:65],
            ]
        )
    )
    labels = (np.arange(len(vectors)) % 10 == 0).astype(int)

    result = find_near_duplicates(
        make_vectors_df(spark, vectors, labels),
        SearchConfig(0.93, 4, 4),
        within="label",
    )

    assert collect_clusters(result) == reference_clusters(
        build_adjacency_matrix(vectors, labels, 0.93)
    )
    assert result.recall == 1


def test_counts_dense_cluster_edges_without_materialising_them(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "TILE", 100)
    rng, axes = np.random.default_rng(2), np.eye(24)
    # The second cluster and the single vector lie at the threshold, so only some pairs match.
    centres = (
        [axes[0]] * 1_500
        + [axes[0] + 0.39 * axes[1]] * 300
        + [axes[0] - 0.39 * axes[1]]
    )
    vectors = centres + 0.005 * rng.normal(size=(1_801, 24))
    labels = np.zeros(1_801, int)

    result = find_near_duplicates(
        make_vectors_df(spark, vectors, labels), SearchConfig(0.93)
    )

    assert collect_clusters(result) == reference_clusters(
        build_adjacency_matrix(vectors, labels, 0.93)
    )
    assert result.links.count() < len(vectors)


def test_nn_descent_improves_initial_graph_and_reports_accurate_recall(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(neighbours, "TILE", 16)
    vectors = np.random.default_rng(1).normal(size=(900, 5))
    labels = np.zeros(900, int)
    points = make_vectors_df(spark, vectors, labels).selectExpr(
        "vec_id AS node", "0L AS space", "embedding AS vector", "0D AS radius"
    )
    adjacency = build_adjacency_matrix(vectors, labels, 0.93)
    has_neighbours = adjacency.any(axis=1)

    def measure_recall(rounds):
        config = SearchConfig(0.93, projections=2, tolerance=0.02, max_rounds=rounds)
        edges, audited_recall = neighbours.run_nn_descent(points, config, folder)
        node_ids, neighbour_ids = np.array(collect_rows(edges, "node", "neighbour")).T
        assert adjacency[node_ids, neighbour_ids].all()
        degrees = np.bincount(node_ids, minlength=len(vectors))
        assert audited_recall == pytest.approx(
            np.mean(degrees[has_neighbours] / adjacency.sum(axis=1)[has_neighbours])
        )
        return audited_recall

    assert measure_recall(1) < 0.98 <= measure_recall(20)


def test_invalid_and_incomparable_vectors_have_no_neighbours(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, np.nan], [np.inf, 1.0]]
    rows = [(10 + n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (1, [1.0, 1.0], 1),
        (1, [0.0, 1.0], 1),
        (2, [1e300, 1e300], 1),
        (3, [5e-324] * 2, 1),
    ]
    rows += [
        (4, [1.0, 1.0], None),
        (5, [1.0, 1.0], None),
        (6, [1.0, 1.0], 2),
        (7, [1.0] * 3, 1),
    ]
    vectors = table(spark, VECTOR_SCHEMA, [*rows, (None, [1.0, 1.0], 1)])
    vectors = with_extra_columns(vectors, "node vector group space n_links kept")

    actual = collect_clusters(
        find_near_duplicates(vectors, SearchConfig(0.93), "label")
    )

    assert actual[:4] == [
        (1, 2, 1, True),
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 2, 1, False),
    ]
    assert actual[4:] == [
        (vec_id, 0, vec_id, True) for vec_id in [4, 5, 6, 7, *range(10, 22)]
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicates(
            table(spark, VECTOR_SCHEMA, []), SearchConfig(0.93)
        ).classes.count()
        == 0
    )


def test_query_matches_brute_force(spark, sample_dir):
    rows = sorted(
        read_table_rows(sample_dir, "embeddings", "vec_id", "embedding", "label")
    )
    _, vectors, labels = map(np.array, zip(*rows))
    result = queries.embedding_duplicates(spark, sample_dir).drop(
        "representative", "audited_recall"
    )
    assert collect_rows(result) == reference_clusters(
        build_adjacency_matrix(vectors, labels, 0.93)
    )
