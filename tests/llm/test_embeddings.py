"""Test embedding deduplication against a brute-force pairwise comparison."""

import math
from collections import Counter

import numpy as np

from playmart.llm import embeddings
from playmart.llm.embeddings import deduplicate_embeddings, fit_centroids
from playmart.llm.queries import embedding_duplicates
from tests.llm.corpus import (
    expected_clusters,
    spy_on_tile_row_counts,
    stored_rows,
    with_conflicting_columns,
)

SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_clusters(ids: list[int], vectors: np.ndarray) -> list[tuple]:
    adjacency = np.triu(l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9, 1)
    return expected_clusters(ids, np.argwhere(adjacency).tolist())


def found(result_df) -> list[tuple]:
    rows = result_df.collect()
    assert all(row.kept == (row.vec_id == row.component_id) for row in rows)
    return [row[:3] for row in rows]


def test_centroids_match_cluster_directions():
    noise = np.random.default_rng(0).normal(0, 0.1, (300, 8))
    points = l2_normalize(np.tile(np.eye(8)[:3], (100, 1)) + noise)
    assert np.allclose(fit_centroids(points, 3), np.eye(8)[:3], atol=0.05)


def test_query_matches_brute_force(spark, tiny_data):
    ids, vectors = zip(
        *stored_rows(tiny_data, "vec_id", "embedding", table="embeddings")
    )
    expected = brute_force_clusters(list(ids), np.array(vectors))
    assert sorted(found(embedding_duplicates(spark, tiny_data))) == sorted(expected)


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(0)
    base_vectors = l2_normalize(rng.normal(size=(3000, 64)))
    noise = rng.normal(size=(3000, 64))
    orthogonal = l2_normalize(
        noise - base_vectors * (noise * base_vectors).sum(axis=1, keepdims=True)
    )
    cosines = np.repeat([0.901, 0.899], 1500)[:, None]
    vectors = np.vstack(
        [base_vectors, cosines * base_vectors + np.sqrt(1 - cosines**2) * orthogonal]
    )
    result_df = deduplicate_embeddings(
        spark.createDataFrame(enumerate(vectors.tolist()), SCHEMA)
    )
    link_counts = np.array([n_links for _, n_links, _ in sorted(found(result_df))])
    assert (
        link_counts.max() == 1
        and link_counts[:1500].mean() > 0.99
        and not link_counts[1500:3000].any()
    )


def test_maintains_recall_when_five_cells_are_insufficient(spark):
    rng = np.random.default_rng(3)
    base_vectors = l2_normalize(rng.normal(size=(15_000, 64)))
    noise = rng.normal(size=(15_000, 64))
    orthogonal = l2_normalize(
        noise - base_vectors * (noise * base_vectors).sum(axis=1, keepdims=True)
    )
    vectors = np.vstack(
        [base_vectors, 0.901 * base_vectors + math.sqrt(1 - 0.901**2) * orthogonal]
    )
    result_df = deduplicate_embeddings(
        spark.createDataFrame(enumerate(vectors.tolist()), SCHEMA)
    )
    recall = result_df.filter("n_links = 1").count() / len(vectors)
    assert recall >= 0.998


def test_skewed_cell_is_fully_compared_across_blocks(spark, no_broadcast):
    rng = np.random.default_rng(1)
    large_cluster = np.ones(16) + rng.normal(0, 0.3, (300, 16))
    vectors = np.vstack(
        [
            large_cluster,
            large_cluster[:1].repeat(200, axis=0),
            rng.normal(size=(100, 16)),
        ]
    )
    ids = rng.permutation(len(vectors)).tolist()
    vectors_df = spark.createDataFrame(zip(ids, vectors.tolist()), SCHEMA)
    result_df = deduplicate_embeddings(vectors_df, block_size=100)
    assert sorted(found(result_df)) == sorted(brute_force_clusters(ids, vectors))


def test_dense_cluster_compares_only_outliers(spark, monkeypatch):
    tile_row_counts = spy_on_tile_row_counts(monkeypatch, embeddings)
    noise = np.random.default_rng(2).normal(size=(1010, 16))
    vectors = 1 + noise * np.repeat([0.1, 0.45], [1000, 10])[:, None]
    vectors_df = spark.createDataFrame(enumerate(vectors.tolist()), SCHEMA)
    result_df = deduplicate_embeddings(vectors_df, block_size=20)
    assert sorted(found(result_df)) == brute_force_clusters(list(range(1010)), vectors)
    assert tile_row_counts[0] < 5 * len(vectors)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [*enumerate(invalid_vectors), (None, [1.0, 1.0])]
    rows += [
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (21, [1e300, 1e300]),
        (22, [1e-300, 1e-300]),
    ]
    rows += [(30, [-1.0, -1.0]), (31, [1.0, 1.0, 0.0]), (32, [2.0, 2.0, 0.1])]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "id", "cell", "kept", "vector"
    )
    expected = [
        (vec_id, 0, vec_id) for vec_id in [*range(len(invalid_vectors)), None, 30]
    ]
    expected += [
        (20, 3, 20),
        (20, 3, 20),
        (21, 3, 20),
        (22, 3, 20),
        (31, 1, 31),
        (32, 1, 31),
    ]
    assert Counter(found(deduplicate_embeddings(vectors_df))) == Counter(expected)
    assert deduplicate_embeddings(vectors_df.limit(0)).count() == 0
