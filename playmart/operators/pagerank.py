"""Weighted PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.keys import explode_shards, shard_count, shard_id
from playmart.operators.frames import get_shuffle_partitions, union_all
from playmart.operators.joins import balanced_join
from playmart.sources.scratch import Workspace, materialize

DAMPING = 0.85
EDGES_PER_SHARD = 100_000


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    iterations: int,
    damping: float = DAMPING,
    edges_per_shard: int = EDGES_PER_SHARD,
) -> DataFrame:
    """Compute PageRank as (node, score) from a column of distinct nodes and edges (src, dst, weight).

    Scores start uniform and always sum to 1: a dangling node's score is redistributed evenly to
    all nodes. Edges are partitioned once, with high out-degree nodes split into several shards, so
    each iteration shuffles only scores. Scores are checkpointed to scratch space every iteration,
    which truncates the lineage and limits recomputation after executor loss to one iteration.
    """
    out_edge_stats = edges.groupBy(F.col("src").alias("node")).agg(
        F.count("*").alias("edges"),
        F.sum("weight").alias("total"),
        shard_count(edges_per_shard).alias("shards"),
    )
    vertices = materialize(
        nodes.toDF("node").join(out_edge_stats, "node", "left"), "vertices"
    )
    node_count, edge_count = vertices.agg(F.count("*"), F.sum("edges")).first()
    uniform_score = 1 / max(node_count, 1)
    scores = vertices.withColumn("score", F.lit(uniform_score))
    if edge_count:
        num_partitions = min(
            edge_count // edges_per_shard + 1,
            get_shuffle_partitions(edges.sparkSession),
        )
        normalized_edges = _normalize_edges(edges, vertices, num_partitions).persist()
        try:
            with Workspace(edges.sparkSession, "scores") as workspace:
                for _ in range(iterations):
                    scores = workspace.store(
                        _update_scores(
                            scores, normalized_edges, damping, uniform_score
                        ),
                        replacing=scores,
                    )
                scores = materialize(scores, "scores")
        finally:
            normalized_edges.unpersist()
    return scores.select("node", "score")


def _normalize_edges(edges: DataFrame, vertices: DataFrame, tasks: int) -> DataFrame:
    """Normalize weights per source as ``share``, partitioned and sorted for the join with scores."""
    normalized_edges = balanced_join(
        edges.withColumnRenamed("src", "node"), vertices, "node"
    ).select(
        "node",
        shard_id("dst", "shards").alias("shard"),
        "dst",
        (F.col("weight") / F.col("total")).alias("share"),
    )
    return normalized_edges.repartition(tasks, "node", "shard").sortWithinPartitions(
        "node", "shard"
    )


def _update_scores(
    scores: DataFrame, normalized_edges: DataFrame, damping: float, uniform_score: float
) -> DataFrame:
    source_scores = scores.select(
        "node", explode_shards("shards").alias("shard"), "score"
    )
    contributions = normalized_edges.join(source_scores, ["node", "shard"]).select(
        F.col("dst").alias("node"), (F.col("score") * F.col("share")).alias("received")
    )
    totals = (
        union_all(
            [
                scores.select("node", "shards", F.lit(0.0).alias("received")),
                contributions,
            ]
        )
        .groupBy("node")
        .agg(F.max("shards").alias("shards"), F.sum("received").alias("received"))
    )
    dangling_mass = (
        scores.filter(F.isnull("shards")).agg(F.zeroifnull(F.sum("score"))).scalar()
    )
    score = (1 - damping) * uniform_score + damping * (
        F.col("received") + dangling_mass * uniform_score
    )
    return totals.select("node", "shards", score.alias("score"))
