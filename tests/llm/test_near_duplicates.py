"""Test the n-gram Jaccard join against a brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from playmart.llm import lsh_forest, near_duplicates, words
from playmart.llm.near_duplicates import drop_near_duplicates, jaccard_join
from playmart.llm.queries import near_duplicate_classes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    expected_clusters,
    spy_on_tile_row_counts,
    documents,
    replace_random_words,
    generate_text,
    stored_rows,
    with_conflicting_columns,
    words_of,
)


def brute_force_clusters(rows: list[tuple]) -> Counter:
    shingle_sets = [
        {
            " ".join(tokens[i : i + 5])
            for i in range(max(len(tokens) - 4, 1) if tokens else 0)
        }
        for tokens in (words_of(text) for _, text in rows)
    ]
    edges = [
        (i, j)
        for i, j in combinations(range(len(rows)), 2)
        if 9 * len(shingle_sets[i] & shingle_sets[j])
        >= 4 * (len(shingle_sets[i]) + len(shingle_sets[j]))
        > 0
    ]
    return Counter(expected_clusters([doc_id for doc_id, _ in rows], edges))


def found(result_df) -> Counter:
    rows = result_df.collect()
    assert all(row.kept == (row.doc_id == row.class_id) for row in rows)
    return Counter((row.doc_id, row.n_links, row.class_id) for row in rows)


def test_minhash_signatures_approximate_jaccard_similarity():
    texts = pa.array([generate_text(0, 1004), generate_text(0, 504)])
    signatures = lsh_forest.minhash_signatures(
        *words.deduplicate_hashes(*words.shingle_hashes(texts))
    ).to_pylist()
    left, right = (np.frombuffer(signature, "<u2") for signature in signatures)
    assert np.mean(left == right) == pytest.approx(0.5, abs=0.1)


def test_prefix_depth_is_reduced_to_meet_target_recall():
    depths = [
        lsh_forest.depth_for_recall(threshold, 0.99999)
        for threshold in (0.97, 0.83, 0.8)
    ]
    assert depths == [lsh_forest.DEPTH, 6, 5]
    assert (
        lsh_forest.collision_probability(0.8, 5)
        >= 0.99999
        > lsh_forest.collision_probability(0.8, 6)
    )


def test_dense_cluster_does_not_reduce_recall_at_threshold(spark, monkeypatch):
    depths = []

    def spy_nodes_at(leaves, depth):
        depths.append(depth)
        return lsh_forest.nodes_at(leaves, depth)

    monkeypatch.setattr(near_duplicates, "nodes_at", spy_nodes_at)
    prefix = " ".join(f"word{i}" for i in range(300))
    rows = [(doc_id, f"{prefix} ending{doc_id}") for doc_id in range(400)]
    result_df = jaccard_join(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found(result_df) == Counter((doc_id, len(rows) - 1, 0) for doc_id, _ in rows)
    assert (
        lsh_forest.collision_probability(near_duplicates.THRESHOLD, *depths)
        >= near_duplicates.RECALL
    )


def test_query_matches_brute_force(spark, small_data):
    expected = brute_force_clusters(stored_rows(small_data, "doc_id", "text"))
    assert found(near_duplicate_classes(spark, small_data)) == expected


def test_finds_large_clusters_and_transitive_matches_across_blocks(spark, no_broadcast):
    texts = [
        replace_random_words(generate_text(0, 200), seed, seed % 5)
        for seed in range(150)
    ]
    texts += [
        f"{generate_text(1, 100)} {generate_text(seed, seed % 40)}"
        for seed in range(100, 160)
    ]
    texts += [
        " ".join(generate_text(2, 500).split()[i : i + 100]) for i in range(0, 400, 10)
    ]
    rows = [(-7 * i % 1009, text) for i, text in enumerate(texts)]
    assert found(
        jaccard_join(documents(spark, rows), block_items=16)
    ) == brute_force_clusters(rows)


def test_dense_cluster_skips_pairwise_comparison(spark, monkeypatch):
    tile_row_counts = spy_on_tile_row_counts(monkeypatch, near_duplicates)
    rows = [
        (seed, replace_random_words(generate_text(0, 200), seed, 1))
        for seed in range(3000)
    ]
    result_df = jaccard_join(documents(spark, rows), block_items=20)
    assert found(result_df) == Counter((seed, 2999, 0) for seed in range(3000))
    assert tile_row_counts[0] < 10 * len(rows)


def test_handles_edge_case_rows(spark):
    borderline_texts = [
        generate_text(0, 104),
        generate_text(0, 84),
        generate_text(1, 104),
        generate_text(1, 83),
    ]
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                *borderline_texts,
                "Two  words",
                "two\nWORDS",
            ]
        )
    ]
    rows += rows[-5:]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, (None, "x")]), "id", "content", "kept", "item"
    )
    assert found(jaccard_join(docs_df)) == brute_force_clusters(rows) + Counter(
        [(None, 0, None)]
    )
    assert jaccard_join(docs_df.limit(0)).count() == 0


def test_keeps_one_document_per_cluster(spark):
    rows = [
        (3, generate_text(0, 200)),
        (2, replace_random_words(generate_text(0, 200), 0, 2)),
        (5, None),
        (None, "x"),
    ]
    deduplicated_rows = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows * 2), "kept")
    ).collect()
    assert Counter(map(tuple, deduplicated_rows)) == Counter(
        (*row, "mine") for row in [*rows[1:], rows[3]]
    )
