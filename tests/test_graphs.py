"""Test graph algorithms against in-memory reference results on small graphs."""

import random
from itertools import combinations, pairwise

import numpy as np

from playmart.operators.communities import louvain
from playmart.operators.components import connected_components
from playmart.operators.pagerank import page_rank
from tests.builders import make_df
from tests.compare import assert_same_rows, collect_rows

WEIGHTED_EDGE_SCHEMA = "src int, dst int, weight bigint"


def test_connected_components_of_long_chain_star_and_cycle(spark):
    nodes = random.Random(5).sample(range(1000), 200)
    chain = nodes[:130]
    star = nodes[130:190]
    cycle = nodes[190:]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *pairwise(cycle + cycle[:2]),
    ]
    edges.append((1000, 1000))
    expected = [
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
    ]
    assert_same_rows(
        connected_components(make_df(spark, edges, "a int, b int")), expected
    )


def test_page_rank_with_sharded_hub_dangling_nodes_and_isolated_node(spark):
    edges = [(0, leaf, leaf) for leaf in range(1, 9)] + [
        (1, 0, 2),
        (1, 2, 1),
        (2, 1, 5),
    ]
    transition_matrix = np.zeros((10, 10))
    for src, dst, weight in edges:
        transition_matrix[src, dst] = weight
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    expected = np.full(10, 0.1)
    for _ in range(7):
        expected = 0.015 + 0.85 * expected @ transition_matrix

    nodes_df = make_df(spark, [(node,) for node in range(10)], "node int")
    scores_df = page_rank(
        nodes_df,
        make_df(spark, edges, WEIGHTED_EDGE_SCHEMA),
        iterations=7,
        edges_per_shard=3,
    )
    assert_same_rows(scores_df, enumerate(expected.tolist()))


def test_louvain_finds_communities_in_ring_of_cliques(spark):
    cliques = [range(start, start + 8) for start in range(0, 40, 8)]
    edges = [(a, b, 1) for clique in cliques for a, b in combinations(clique, 2)]
    edges += [(clique[0], (clique[0] + 9) % 40, 1) for clique in cliques]
    labels = dict(collect_rows(louvain(make_df(spark, edges, WEIGHTED_EDGE_SCHEMA))))
    assert [len({labels[node] for node in clique}) for clique in cliques] == [1] * 5
    assert len(set(labels.values())) == 5
