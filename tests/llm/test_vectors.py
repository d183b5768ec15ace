"""Test embedding deduplication and nearest-neighbour search against brute-force results."""

from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from repotide.llm import neighbour_descent, queries
from repotide.llm.curve_search import (
    CurveSearchConfig,
    hilbert_keys,
    nearest_neighbours,
)
from repotide.llm.neighbour_descent import NNDescentConfig, find_embedding_duplicates
from tests.helpers import rows_of
from tests.llm.corpus import embeddings, find_connected_components

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("-inf"), 1.0],
]


def brute_force_vector_clusters(vectors: np.ndarray) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    labels = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, adjacency[vec_id].sum() - 1, label, label == vec_id)
        for vec_id, label in labels.items()
    ]


def recall(results: list, vectors: np.ndarray, query_ids: range, k: int) -> float:
    scores = vectors[query_ids] @ vectors.T
    scores[range(len(query_ids)), query_ids] = -np.inf
    top_k = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    ground_truth = {
        (query_id, vec_id)
        for query_id, ids in zip(query_ids, top_k.tolist())
        for vec_id in ids
    }
    assert len(results) == len(ground_truth)
    for row in results:
        assert row.score == pytest.approx(
            vectors[row.query_id] @ vectors[row.vec_id], abs=1e-12
        )
    return len(ground_truth & {(row.query_id, row.vec_id) for row in results}) / len(
        ground_truth
    )


def test_dedup_finds_pairs_chains_and_clusters_exceeding_size_limits(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(600, 32))
    angles = np.arange(12)[:, None] * 0.4
    vectors = np.vstack(
        [
            base_vectors,
            3 * base_vectors[:80] + rng.normal(0, 1.3, (80, 32)),
            base_vectors[100] + rng.normal(0, 0.02, (300, 32)),
            base_vectors[101]
            + rng.normal(size=(200, 32)) * rng.uniform(0.1, 0.5, (200, 1)),
            np.tile(base_vectors[101], (150, 1)),
            np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1],
        ]
    )
    rng.shuffle(vectors)
    monkeypatch.setattr(neighbour_descent, "_VECTORS_PER_SLICE", 50)
    config = NNDescentConfig(
        max_neighbours=16, leaf_size=64, audit_size=2_000, min_recall=1
    )
    result_df = find_embedding_duplicates(
        embeddings(spark, enumerate(vectors)), descent=config
    )
    assert rows_of(result_df) == [
        (*row, 1.0) for row in brute_force_vector_clusters(vectors)
    ]


def test_dedup_finds_pairs_near_threshold_despite_large_near_duplicate_cluster(spark):
    rng = np.random.default_rng(2)
    base_vectors = rng.normal(size=(1_000, 32))
    planes = np.linalg.qr(rng.normal(size=(30, 32, 2)))[0]
    pairs = [planes @ [1, 0], planes @ [0.901, np.sqrt(1 - 0.901**2)]]
    vectors = np.vstack(
        [base_vectors, *pairs, base_vectors[0] + rng.normal(0, 0.02, (1_500, 32))]
    )
    config = NNDescentConfig(projections=3, leaf_size=16)
    result_df = find_embedding_duplicates(
        embeddings(spark, enumerate(vectors)), descent=config
    )
    assert rows_of(result_df) == [
        (*row, 1.0) for row in brute_force_vector_clusters(vectors)
    ]


def test_dedup_treats_invalid_vectors_as_singletons(spark):
    rows = [
        *enumerate(INVALID_VECTORS * 2),
        (20, [1e200, 0.0]),
        (20, [1e200, 0.0]),
        (21, [1e-200]),
    ]
    rows += [(22, [9.0, 3.0, 3.0, 1.0]), (23, [9.0, -3.0, -3.0, -1.001]), (None, [1.0])]
    result_df = find_embedding_duplicates(embeddings(spark, rows))
    expected_invalid = [(vec_id, 0, vec_id) for vec_id in range(12)]
    expected_valid = [(20, 2, 20), (21, 2, 20), (22, 2, 20), (23, 0, 23)]
    assert (
        rows_of(result_df, "vec_id", "n_links", "component_id")
        == expected_invalid + expected_valid
    )


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(1 << bits), repeat=axes)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)) == {1}


def test_search_recall_on_clustered_vectors_with_varying_norms(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(60, 24))[rng.integers(60, size=6_000)]
    vectors = (vectors + rng.normal(0, 0.2, vectors.shape)) * rng.uniform(
        0.5, 2, (6_000, 1)
    )
    df = embeddings(spark, enumerate(vectors))
    result_df = nearest_neighbours(
        df, df.filter("vec_id % 6 = 0"), 10, CurveSearchConfig(audit_size=200)
    )
    assert recall(result_df.collect(), vectors, range(0, 6_000, 6), 10) >= 0.9


def test_search_breaks_ties_by_id_and_skips_invalid_vectors(spark):
    rows = [
        *enumerate(INVALID_VECTORS),
        *[(vec_id, [1.0, 1.0]) for vec_id in range(10, 500)],
    ]
    df = embeddings(spark, [*rows, (600, [3.0]), (600, [3.0]), (None, [9.0, 9.0])])
    result_df = nearest_neighbours(df, df.filter("vec_id IN (0, 2, 4, 11, 499)"), 3)
    assert rows_of(result_df.drop("audited_recall")) == [
        *[(11, 1, 600, 3.0), (11, 2, 10, 2.0), (11, 3, 12, 2.0)],
        *[(499, 1, 600, 3.0), (499, 2, 10, 2.0), (499, 3, 11, 2.0)],
    ]


def test_search_with_fewer_than_k_candidates(spark):
    df = embeddings(spark, [(1, [1.0, 0.0]), (2, [-2.0, 0.0])])
    result_df = nearest_neighbours(df, df, 20).drop("audited_recall")
    assert rows_of(result_df) == [(1, 1, 2, -2.0), (2, 1, 1, -2.0)]
    assert nearest_neighbours(embeddings(spark, []), df, 20).isEmpty()


def test_empty_input_returns_no_rows(spark):
    empty_df = embeddings(spark, [])
    assert find_embedding_duplicates(empty_df).isEmpty()
    assert nearest_neighbours(empty_df, empty_df, 20).isEmpty()


def test_search_and_dedup_recall_on_sample(spark, large_sample):
    table = pq.read_table(f"{large_sample}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    actual = queries.neighbour_search(spark, large_sample).collect()
    assert recall(actual, vectors, range(0, len(vectors), 20), 20) >= 0.9
    actual = queries.embedding_dedup(spark, large_sample).drop("audited_recall")
    assert rows_of(actual) == brute_force_vector_clusters(vectors)
