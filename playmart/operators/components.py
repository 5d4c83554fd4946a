"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). In practice it
converges in a logarithmic number of iterations, even for long chains, and the edge count never
exceeds that of the input.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import balanced_join
from playmart.sources.scratch import Workspace, materialize


def connected_components(graph: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node of its ``component``.

    ``graph`` is an edge list with two columns of the same type. Nodes that have only self-loops
    are omitted.
    """
    endpoints = graph.columns
    edges = graph.select(
        F.greatest(*endpoints).alias("high"), F.least(*endpoints).alias("low")
    )
    with Workspace(graph.sparkSession, "links") as workspace:
        edges = workspace.store(edges.filter(F.col("high") != F.col("low")).distinct())
        while not _is_star_forest(edges):
            edges = workspace.store(_large_star(edges), replacing=edges)
            edges = workspace.store(_small_star(edges), replacing=edges)
        roots = edges.select("low", "low").distinct()
        return materialize(edges.union(roots).toDF("node", "component"), "components")


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's minimum neighbour, if smaller."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("high", "low")
    joined = balanced_join(edges, min_neighbours, "low", "left")
    return joined.select("high", F.coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined = balanced_join(edges, _get_min_neighbours(edges), "high")
    high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(high.alias("high"), F.col("smallest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    nodes = endpoints.groupBy("node").agg(
        (F.bool_or(F.col("end") == "high") & (F.count("*") > 1)).alias("unsettled")
    )
    return nodes.filter("unsettled").isEmpty()
