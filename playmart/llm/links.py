"""Cluster groups of similar items into duplicate classes without materializing all linked pairs.

A similarity join splits each ``group`` of items into bounded blocks and compares each pair of
blocks as one *tile*. A tile emits one row per linked item, with its link count and the smallest
item in its connected component within the tile. That is enough to compute total link counts and
merge items into classes.

By the triangle inequality, items within half the distance threshold of a common point are all
linked to each other. Links in such a *clique* are counted without pairwise comparison, so a huge
group of near duplicates costs no more per item than a small one.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.keys import explode_shards, shard_id
from playmart.operators.components import connected_components
from playmart.operators.joins import balanced_join

SUMMARY_SCHEMA = "item long, n_links long, root long"


def into_tiles(items: DataFrame, spread_by: str) -> DataFrame:
    """Replicate each item to every tile (``low``, ``high``) in which it must be compared.

    Each input row has its ``group``, an ``is_clique`` flag, the group's number of ``blocks``, and
    ``met``: the (group, blocks) of every group to compare against, including its own.
    """
    own_block = F.struct("group", shard_id(spread_by, "blocks").alias("block"))
    other_block = F.struct("met.group", "block")
    return (
        items.withColumn("met", F.explode("met"))
        .filter(~F.col("is_clique") | (F.col("met.group") != F.col("group")))
        .withColumn("block", explode_shards("met.blocks"))
        .withColumns(
            {
                "low": F.least(own_block, other_block),
                "high": F.greatest(own_block, other_block),
            }
        )
        .withColumns(
            {"is_row": own_block <= other_block, "is_column": own_block >= other_block}
        )
        .drop("group", "is_clique", "blocks", "met", "block")
    )


def tile_block_indices(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of a tile's two blocks, which are equal for a self-comparison."""
    return np.flatnonzero(tile["is_row"].to_numpy()), np.flatnonzero(
        tile["is_column"].to_numpy()
    )


def linked_pairs(tile: pa.Table, is_link: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Convert an adjacency matrix over the tile's two blocks to unique pairs of tile indices."""
    rows, columns = tile_block_indices(tile)
    left, right = np.nonzero(
        np.triu(is_link, 1) if np.array_equal(rows, columns) else is_link
    )
    return rows[left], columns[right]


def summarize_tile(tile: pa.Table, left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Aggregate links into ``SUMMARY_SCHEMA`` rows, weighted by the other item's ``copies``."""
    items = tile["item"].to_numpy()
    copies = tile["copies"].to_numpy()
    n_links = np.bincount(left, copies[right], len(items))
    n_links += np.bincount(right, copies[left], len(items))
    order = np.argsort(items)
    ranks = np.argsort(order)
    roots = order[
        _local_connected_components(len(items), ranks[left], ranks[right])[ranks]
    ]
    has_links = n_links > 0
    columns = (
        items[has_links],
        n_links[has_links].astype(np.int64),
        items[roots[has_links]],
    )
    return pa.table(list(columns), ["item", "n_links", "root"])


def summarize_cliques(items: DataFrame) -> DataFrame:
    """Return ``SUMMARY_SCHEMA`` rows for the links within cliques."""
    members = items.filter("is_clique").select("group", "item", "copies")
    totals = members.groupBy("group").agg(
        F.sum("copies").alias("all"), F.min("item").alias("root")
    )
    n_links = (F.col("all") - F.col("copies")).alias("n_links")
    return balanced_join(members, totals, "group").select("item", n_links, "root")


def assign_duplicate_classes(
    members: DataFrame, distinct_items: DataFrame, summaries: DataFrame
) -> DataFrame:
    """Return each member's ``id``, ``n_links`` and ``class_id`` (its component's smallest id).

    Args:
        members: each ``id`` with its ``content`` key, shared by exact duplicates and possibly null.
        distinct_items: each ``content`` with its smallest id as ``item`` and number of ``copies``.
        summaries: the materialized ``SUMMARY_SCHEMA`` rows of all tiles.
    """
    components = connected_components(summaries.select("item", "root")).toDF(
        "item", "component"
    )
    link_counts = summaries.groupBy("item").agg(F.sum("n_links").alias("n_links"))
    classes = (
        distinct_items.join(link_counts, "item", "left")
        .join(components, "item", "left")
        .filter(F.col("n_links").isNotNull() | (F.col("copies") > 1))
        .select(
            "content",
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "item").alias("class_id"),
        )
    )
    return balanced_join(
        members.select("id", "content"), classes, "content", "left"
    ).select(
        "id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("class_id", "id").alias("class_id"),
    )


def _local_connected_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Find connected components over ``range(num_nodes)`` by hooking and pointer jumping."""
    parent = np.arange(num_nodes)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        left, right = parent[left], parent[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
    return parent
