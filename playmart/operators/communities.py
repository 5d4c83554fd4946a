"""Community detection using a parallel variant of the Louvain method (Blondel et al., 2008).

Nodes move to the neighbouring community with the highest modularity gain; communities are then
collapsed into nodes and the process repeats on the smaller graph. The number of communities
isn't fixed in advance. Every step is a join and an aggregation, materialized to scratch storage.

Each iteration scans all edges, so they are preprocessed: nodes get order-preserving integer IDs,
and edges are packed into bounded-size adjacency lists, which are joined instead of single edges.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count
from math import inf

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.keys import explode_shards, hash_fraction, shard_count, shard_id
from playmart.operators.frames import fits_broadcast, get_shuffle_partitions
from playmart.operators.joins import balanced_join, with_group_total
from playmart.operators.ranking import with_global_row_number
from playmart.sources.scratch import Workspace, materialize

# Modularity gains below this threshold count as no improvement.
TOLERANCE = 1e-4

LINKS_PER_SHARD = 10_000

# Move only a fraction of nodes per iteration, or neighbours would swap communities indefinitely.
_MOVE_FRACTION = 0.8

_CURRENT_COMMUNITY_COLUMNS = ("degree", "community", "pull")


def louvain(edges: DataFrame, tolerance: float = TOLERANCE, seed: int = 0) -> DataFrame:
    """Return (node, community) for an undirected graph of (src, dst, weight) edges.

    Iterations and levels stop when the gain falls below ``tolerance``. Each community is labelled
    with an arbitrary node. With integer weights, the result is deterministic for a given seed.
    """
    symmetric_edges = edges.select("src", "dst", "weight").union(
        edges.select("dst", "src", "weight")
    )
    with Workspace(edges.sparkSession, "communities") as workspace:
        graph = workspace.store(_sum_edge_weights(symmetric_edges))
        (total_weight,) = graph.agg(F.sum("weight")).first()
        if not total_weight:
            return materialize(
                _init_singleton_communities(graph).select("node", "community"),
                "communities",
            )
        names = with_global_row_number(
            graph.select(F.col("src").alias("name")).distinct(), ["name"], "node"
        )
        node_ids = names.toDF("node", "community")
        for endpoint in ("src", "dst"):
            graph = workspace.store(
                _relabel(graph, endpoint, node_ids), replacing=graph
            )
        nodes = _LouvainOptimizer(
            workspace, names, total_weight, tolerance, count(seed)
        ).run(graph)
        original_names = names.select("node", F.col("name").alias("community"))
        named_nodes = _relabel(nodes, "community", original_names).join(names, "node")
        return materialize(
            named_nodes.select(F.col("name").alias("node"), "community"), "communities"
        )


@dataclass(frozen=True)
class _LouvainOptimizer:
    """Modularity optimizer. ``total`` is the total edge weight; ``names`` maps node IDs to names."""

    work: Workspace
    names: DataFrame
    total: float
    tolerance: float
    seeds: Iterator[int]

    def run(self, graph: DataFrame) -> DataFrame:
        nodes, _ = self._settle(graph, _init_singleton_communities(graph))
        coarse_graph = self.work.store(_aggregate_graph(graph, nodes))
        while True:
            coarse_nodes, gain = self._settle(
                coarse_graph, _init_singleton_communities(coarse_graph)
            )
            if gain < self.tolerance:
                break
            nodes = self.work.store(
                _relabel(nodes, "community", coarse_nodes), replacing=nodes
            )
            coarse_graph = self.work.store(
                _aggregate_graph(coarse_graph, coarse_nodes), replacing=coarse_graph
            )
            self.work.release(coarse_nodes)
        # Coarsening locks in early misassignments, so refine once more on the original graph.
        return self._settle(graph, nodes)[0]

    def _settle(self, graph: DataFrame, nodes: DataFrame) -> tuple[DataFrame, float]:
        """Run the local moving phase to convergence. Return the assignments and modularity gain.

        Each iteration finds every node's best community and moves a fresh sample of the nodes.
        The sampling fraction is halved whenever the moves cancel each other out.
        """
        node_metadata, adjacency = self._packed(graph)
        nodes = initial_nodes = self.work.store(
            nodes.join(node_metadata.drop("name"), "node")
        )
        move_fraction = _MOVE_FRACTION
        best_moves = None
        scores = [-inf]
        while True:
            joined = self._choices(adjacency, nodes).join(
                node_metadata.hint("merge"), "node"
            )
            best_moves = self.work.store(joined, replacing=best_moves)
            score, potential_gain = best_moves.agg(
                F.sum("pull"), 2 * F.sum("gain")
            ).first()
            scores.append(score / self.total)
            if scores[-1] - scores[-2] < self.tolerance:
                move_fraction /= 2
            if move_fraction * potential_gain / self.total < self.tolerance:
                assignments = self.work.store(
                    best_moves.select("node", "degree", "community")
                )
                self.work.release(best_moves, initial_nodes, node_metadata, adjacency)
                return assignments, scores[-1] - scores[1]
            should_move = hash_fraction(next(self.seeds), "name") < move_fraction
            new_community = F.when(should_move, F.col("best")).otherwise(
                F.col("community")
            )
            nodes = best_moves.select(
                "node", "degree", new_community.alias("community"), "shards"
            )

    def _packed(self, graph: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return node metadata (``name``, ``shards``) and adjacency lists keyed by (dst, shard)."""
        node_stats = graph.groupBy(F.col("src").alias("node")).agg(
            F.sum("weight").alias("degree"),
            shard_count(LINKS_PER_SHARD).alias("shards"),
        )
        node_stats = self.work.store(node_stats)
        degrees = node_stats.select(F.col("node").alias("src"), "degree")
        shard_counts = node_stats.select(F.col("node").alias("dst"), "shards")
        edges = balanced_join(graph.filter("src != dst"), degrees, "src")
        adjacency = (
            balanced_join(edges, shard_counts, "dst")
            .withColumn("shard", shard_id("src", "shards"))
            .repartition(get_shuffle_partitions(graph.sparkSession), "dst", "shard")
            .groupBy("dst", "shard")
            .agg(F.collect_list(F.struct("src", "degree", "weight")).alias("links"))
            .select("dst", "shard", "links.src", "links.degree", "links.weight")
        )
        node_metadata = node_stats.drop("degree").join(self.names, "node")
        materialized = self.work.store(node_metadata), self.work.store(adjacency)
        self.work.release(node_stats)
        return materialized

    def _choices(self, adjacency: DataFrame, nodes: DataFrame) -> DataFrame:
        """Return each node's current score (``pull``), ``best`` community and ``gain`` from moving."""
        volume_without_node = F.col("volume") - F.when(
            F.col("at_home"), F.col("degree")
        ).otherwise(0)
        score = F.col("weight") - volume_without_node * (F.col("degree") / self.total)
        candidates = (
            _get_candidate_communities(adjacency, nodes)
            .withColumn("pull", score)
            .groupBy("node")
        )
        current_cols = (
            F.max(F.when(F.col("at_home"), F.col(name))).alias(name)
            for name in _CURRENT_COMMUNITY_COLUMNS
        )
        ranked = candidates.agg(
            F.max(F.struct("pull", "at_home", "community")).alias("top"), *current_cols
        )
        return ranked.select(
            *("node", *_CURRENT_COMMUNITY_COLUMNS),
            F.col("top.community").alias("best"),
            (F.col("top.pull") - F.col("pull")).alias("gain"),
        )


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))


def _init_singleton_communities(graph: DataFrame) -> DataFrame:
    degrees = graph.groupBy(F.col("src").alias("node")).agg(
        F.sum("weight").alias("degree")
    )
    return degrees.withColumn("community", F.col("node"))


def _get_candidate_communities(adjacency: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each node's current and neighbouring communities, with its edge ``weight`` to each.

    A community's ``volume`` is the sum of its members' degrees.
    """
    with_volume = with_group_total(nodes, ["community"], "degree", "volume")
    shard = explode_shards("shards").alias("shard")
    targets = with_volume.select(
        F.col("node").alias("dst"), shard, "community", "volume"
    )
    targets = targets.hint("broadcast" if fits_broadcast(nodes) else "shuffle_hash")
    edge = F.inline(F.arrays_zip("src", "degree", "weight")).alias(
        "node", "degree", "weight"
    )
    neighbouring = adjacency.join(targets, ["dst", "shard"]).select(
        edge, "community", "volume"
    )
    current = with_volume.drop("shards").withColumns(
        {"weight": F.lit(0), "at_home": F.lit(True)}
    )
    return (
        current.unionByName(neighbouring.withColumn("at_home", F.lit(False)))
        .groupBy("node", "degree", "community", "volume")
        .agg(F.sum("weight").alias("weight"), F.bool_or("at_home").alias("at_home"))
    )


def _relabel(df: DataFrame, name: str, nodes: DataFrame) -> DataFrame:
    """Replace each node in column ``name`` with its community label."""
    labels = nodes.select(F.col("node").alias(name), F.col("community").alias("_label"))
    return (
        balanced_join(df, labels, name)
        .withColumn(name, F.col("_label"))
        .select(*df.columns)
    )


def _aggregate_graph(graph: DataFrame, nodes: DataFrame) -> DataFrame:
    return _sum_edge_weights(_relabel(_relabel(graph, "src", nodes), "dst", nodes))
