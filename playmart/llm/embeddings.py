"""Near-duplicate vector detection using spherical k-means cells and blocked cosine similarity.

Identical vectors are deduplicated first. Each vector is assigned to its few nearest cells so that
pairs across a cell boundary are still compared, and a pair is counted only in its first shared
cell. Large cells are split into blocks, and each pair of blocks is one matrix product in its own
task. A large group of vectors close to a centroid forms a clique and needs no internal comparisons.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.keys import fingerprint_hex, hash_fraction, shard_count
from playmart.llm import arrays
from playmart.llm.links import (
    SUMMARY_SCHEMA,
    assign_duplicate_classes,
    into_tiles,
    linked_pairs,
    tile_block_indices,
    summarize_cliques,
    summarize_tile,
)
from playmart.operators.joins import balanced_join
from playmart.sources.scratch import Workspace, materialize

THRESHOLD = 0.9
PROBES = 5
RECALL = 0.999
BLOCK_SIZE = 1024
SAMPLE_VALUES = 1 << 23

_NO_CLIQUE = -1
_ASSIGNMENT_SCHEMA = "cells array<int>, group long"
_SAMPLE_PER_CELL = 32
_MIN_SAMPLE_PER_CELL = 4
_MAX_ITERATIONS = 25
_CONVERGENCE_TOLERANCE = 0.01
_MAX_PRODUCT_ELEMENTS = 1 << 21
_CALIBRATION_PAIRS = 10_000


def deduplicate_embeddings(
    vectors: DataFrame,
    threshold: float = THRESHOLD,
    probes: int = PROBES,
    block_size: int = BLOCK_SIZE,
    sample_values: int = SAMPLE_VALUES,
    recall: float = RECALL,
) -> DataFrame:
    """Group rows whose ``embedding`` cosine similarity is at least ``threshold`` (in float64).

    Returns one row per input row: ``vec_id``, ``n_links`` (direct links), ``component_id`` (the
    smallest id in its connected component) and ``kept`` (whether that id is its own). No link is
    below the threshold. A pair is missed only if its vectors share none of their nearest cells.
    Each vector is assigned to at least ``probes`` cells, and more if needed to reach ``recall``
    on synthetic pairs exactly at the threshold.

    Centroids are fitted on a sample of at most ``sample_values`` scalar values, then all vectors
    are assigned. The number of cells scales with the square root of the vector count, limited by
    the sample size.

    A vector is never linked if it is null, empty or zero, has a null or non-finite component, or
    has a null id. Vectors of different lengths are not linked. Duplicate rows link to each other;
    different vectors with the same id share their links. Other columns are ignored.
    """
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    members = vectors.select(
        F.col("vec_id").cast("long").alias("id"),
        F.when(is_valid, fingerprint_hex("embedding")).alias("content"),
        F.col("embedding").alias("vector"),
    )
    with Workspace(vectors.sparkSession, "embeddings") as workspace:
        by_content = members.filter(F.col("content").isNotNull()).groupBy(
            "content", "vector"
        )
        distinct_df = workspace.store(
            by_content.agg(F.min("id").alias("item"), F.count("*").alias("copies"))
        )
        centroids = fit_centroids(
            *_sample_training_vectors(distinct_df, sample_values), threshold
        )
        calibration_vectors = _sample_calibration_vectors(
            distinct_df, centroids.shape[1], sample_values
        )
        probes = max(
            probes, probes_for_recall(calibration_vectors, centroids, threshold, recall)
        )
        assign_udf = F.arrow_udf(
            lambda batch: _assign_cells(batch, centroids, probes, threshold),
            _ASSIGNMENT_SCHEMA,
        )
        assigned_df = distinct_df.select(
            "item", "copies", "vector", assign_udf("vector").alias("place")
        )
        assigned_df = _keep_large_cliques(workspace.store(assigned_df), block_size)

        tiles = _assign_tiles(assigned_df, block_size, workspace).groupBy(
            "cell", "length", "low", "high"
        )
        tile_summaries = tiles.applyInArrow(
            lambda tile: _compare_tile(tile, threshold), SUMMARY_SCHEMA
        )
        summaries = workspace.store(
            tile_summaries.union(summarize_cliques(assigned_df))
        )
        result = assign_duplicate_classes(members, distinct_df, summaries).select(
            F.col("id").alias("vec_id"),
            "n_links",
            F.col("class_id").alias("component_id"),
            F.col("id").eqNullSafe(F.col("class_id")).alias("kept"),
        )
        return materialize(result, "embeddings")


def fit_centroids(
    sample: np.ndarray, cells: int, threshold: float = THRESHOLD
) -> np.ndarray:
    """Run spherical k-means on randomly ordered unit vectors until few assignments change."""
    centroids = _init_centroids(sample, cells, 2 * threshold**2 - 1)
    labels = np.full(len(sample), -1)
    for _ in range(_MAX_ITERATIONS if len(sample) else 0):
        prev_labels = labels
        labels = np.concatenate(
            [
                cosines.argmax(axis=1)
                for cosines in _batched_cosine_similarities(sample, centroids)
            ]
        )
        if np.mean(labels != prev_labels) < _CONVERGENCE_TOLERANCE:
            break
        sizes = np.bincount(labels, minlength=len(centroids))
        sums = arrays.row_sums(sample[arrays.stable_argsort(labels)], sizes)
        is_nonzero = sums.any(axis=1)
        centroids[is_nonzero] = _normalize_rows(sums[is_nonzero])
    return centroids


def probes_for_recall(
    vectors: np.ndarray, centroids: np.ndarray, threshold: float, recall: float
) -> int:
    """Estimate the minimum number of probes needed to reach ``recall`` for pairs at the threshold.

    Synthetic pairs are built by rotating each of the unit ``vectors`` by the threshold angle.
    """
    if not len(vectors):
        return 1
    rng = np.random.default_rng(0)
    required_probes = []
    batch_size = max(_MAX_PRODUCT_ELEMENTS // max(centroids.shape), 1)
    for start in range(0, _CALIBRATION_PAIRS, batch_size):
        anchors = vectors[
            np.arange(start, min(start + batch_size, _CALIBRATION_PAIRS)) % len(vectors)
        ]
        noise = rng.normal(size=anchors.shape)
        orthogonal = _normalize_rows(
            noise - anchors * (noise * anchors).sum(axis=1, keepdims=True)
        )
        rotated = threshold * anchors + math.sqrt(max(1 - threshold**2, 0)) * orthogonal
        ranks = [
            np.argsort(-side @ centroids.T).argsort() for side in (anchors, rotated)
        ]
        required_probes.append(np.maximum(*ranks).min(axis=1) + 1)
    return int(np.quantile(np.concatenate(required_probes), recall, method="higher"))


def _init_centroids(sample: np.ndarray, cells: int, max_cosine: float) -> np.ndarray:
    """Greedily pick initial centroids that are at least twice the threshold angle apart.

    A large group of near-duplicates would otherwise get many centroids and be split across them.
    """
    seeds = np.zeros((cells, sample.shape[1]), sample.dtype)
    num_seeds = 0
    for vector in sample:
        if num_seeds < cells and (seeds[:num_seeds] @ vector < max_cosine).all():
            seeds[num_seeds] = vector
            num_seeds += 1
    return seeds[:num_seeds]


def _sample_training_vectors(
    distinct_df: DataFrame, sample_values: int
) -> tuple[np.ndarray, int]:
    """Return a k-means training sample of unit vectors and the number of cells to fit."""
    total, dim = distinct_df.agg(F.count("*"), F.mode(F.size("vector"), True)).first()
    if not total:
        return np.zeros((0, 1)), 0
    cells = math.ceil(2 * math.sqrt(total))
    size = min(total, cells * _SAMPLE_PER_CELL, max(sample_values // dim, 1))
    sample = _collect_sample(distinct_df, total, size, dim, seed=0)
    return sample, min(cells, math.ceil(len(sample) / _MIN_SAMPLE_PER_CELL))


def _sample_calibration_vectors(
    distinct_df: DataFrame, dim: int, sample_values: int
) -> np.ndarray:
    """Draw an independent sample, since training vectors lie unusually close to the centroids."""
    total = distinct_df.count()
    size = min(total, _CALIBRATION_PAIRS, max(sample_values // dim, 1))
    return (
        _collect_sample(distinct_df, total, size, dim, seed=1)
        if total
        else np.zeros((0, dim))
    )


def _collect_sample(
    distinct_df: DataFrame, total: int, size: int, dim: int, seed: int
) -> np.ndarray:
    candidates = distinct_df.select(
        hash_fraction(seed, "content").alias("draw"),
        F.slice("vector", 1, dim).alias("vector"),
    )
    sample = (
        candidates.filter(F.col("draw") * total < 1.1 * size + 20)
        .orderBy("draw")
        .limit(size)
    )
    return _to_unit_matrix(sample.toArrow()["vector"].combine_chunks(), dim).astype(
        np.float32
    )


def _assign_cells(
    vectors: pa.ListArray, centroids: np.ndarray, probes: int, threshold: float
) -> pa.StructArray:
    """Return each vector's nearest ``cells`` and its clique ``group``.

    The group is the nearest centroid if within half the threshold angle, else ``_NO_CLIQUE``.
    """
    probes = min(probes, len(centroids))
    dim = centroids.shape[1]
    # The epsilon prevents rounding errors from putting a pair just below the threshold in a clique.
    clique_threshold = math.sqrt((1 + threshold) / 2) + 1e-9
    cells, groups = [], []
    for cosines in _batched_cosine_similarities(
        _to_unit_matrix(vectors, dim), _normalize_rows(centroids.astype(np.float64))
    ):
        cells.append(
            np.argpartition(-cosines, probes - 1, axis=1)[:, :probes].astype(np.int32)
        )
        groups.append(
            np.where(
                cosines.max(axis=1) >= clique_threshold,
                cosines.argmax(axis=1),
                _NO_CLIQUE,
            )
        )
    cells = arrays.to_lists(
        np.concatenate(cells).ravel(), np.full(len(vectors), probes)
    )
    has_expected_dim = vectors.value_lengths().to_numpy() == dim
    groups = np.where(has_expected_dim, np.concatenate(groups), _NO_CLIQUE)
    return pa.StructArray.from_arrays([cells, groups], ["cells", "group"])


def _keep_large_cliques(assigned_df: DataFrame, block_size: int) -> DataFrame:
    """Ungroup cliques that would only add small blocks. Each cell defines at most one clique."""
    sizes = (
        assigned_df.filter(F.col("place.group") != _NO_CLIQUE)
        .groupBy("place.group")
        .count()
    )
    large_groups = [
        group for group, _ in sizes.filter(F.col("count") * 2 > block_size).collect()
    ]
    is_clique = F.col("place.group").isin(large_groups)
    group = F.when(is_clique, F.col("place.group")).otherwise(_NO_CLIQUE)
    columns = {"cells": F.col("place.cells"), "group": group, "is_clique": is_clique}
    return assigned_df.withColumns(columns).drop("place")


def _assign_tiles(
    assigned_df: DataFrame, block_size: int, workspace: Workspace
) -> DataFrame:
    """Replicate each vector to the tiles that pair it with every group in each of its cells."""
    entries = assigned_df.withColumn("cell", F.explode("cells")).withColumn(
        "length", F.size("vector")
    )
    groups = entries.groupBy("cell", "group").agg(
        shard_count(block_size).alias("blocks")
    )
    cell_groups = F.collect_list(F.struct("group", "blocks")).over(
        Window.partitionBy("cell")
    )
    groups = workspace.store(groups.withColumn("met", cell_groups))
    entries = balanced_join(entries, groups, ["cell", "group"], spread_by=["item"])
    return into_tiles(entries, spread_by="vector")


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    cell = tile["cell"][0].as_py()
    dim = tile["length"][0].as_py()
    vectors = _to_unit_matrix(tile["vector"].combine_chunks(), dim)
    rows, columns = tile_block_indices(tile)
    left, right = linked_pairs(tile, vectors[rows] @ vectors[columns].T >= threshold)

    cells = arrays.from_lists(tile["cells"].combine_chunks())[0].reshape(
        tile.num_rows, -1
    )
    for probe_cells in cells.T:
        shares_earlier_cell = (probe_cells[left] < cell) & (
            probe_cells[left, None] == cells[right]
        ).any(axis=1)
        left = left[~shares_earlier_cell]
        right = right[~shares_earlier_cell]
    return summarize_tile(tile, left, right)


def _batched_cosine_similarities(
    vectors: np.ndarray, centroids: np.ndarray
) -> Iterator[np.ndarray]:
    batch_size = max(_MAX_PRODUCT_ELEMENTS // len(centroids), 1)
    return (
        vectors[start : start + batch_size] @ centroids.T
        for start in range(0, len(vectors), batch_size)
    )


def _to_unit_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Convert vectors to an L2-normalized float64 matrix with ``dim`` columns.

    Vectors of other lengths are truncated or zero-padded so they can still be assigned a cell.
    """
    values, sizes = arrays.from_lists(vectors)
    if (sizes == dim).all():
        return _normalize_rows(values.reshape(-1, dim).astype(np.float64))
    matrix = np.zeros((len(sizes), dim))
    col_indices = arrays.concat_ranges(0, sizes)
    in_bounds = col_indices < dim
    matrix[arrays.parent_indices(sizes)[in_bounds], col_indices[in_bounds]] = values[
        in_bounds
    ]
    return _normalize_rows(matrix)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, first dividing by its largest magnitude to avoid overflow."""
    max_abs = np.abs(matrix).max(axis=1, keepdims=True)
    matrix = matrix / np.where(max_abs > 0, max_abs, 1)
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)
