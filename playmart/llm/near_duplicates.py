"""Jaccard self-join on word n-grams, using a MinHash LSH forest and exact verification.

Texts with identical shingle sets are deduplicated into one *item*. The forest's prefix length is
reduced until the target recall is reached, and items sharing a node at that depth are candidates.

Candidate pairs are never materialized. Each item is assigned to the *group* of its largest node,
which co-locates near duplicates. Groups that share a node are compared in bounded tiles (see
``links``), where one matrix product gives all exact intersection sizes. In an oversized group, the
items close to a consensus shingle set form a clique.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm import arrays, words
from playmart.llm.columns import restore_passthrough_columns, alias_passthrough_columns
from playmart.llm.links import (
    SUMMARY_SCHEMA,
    assign_duplicate_classes,
    into_tiles,
    linked_pairs,
    tile_block_indices,
    summarize_cliques,
    summarize_tile,
)
from playmart.llm.lsh_forest import (
    depth_for_recall,
    nodes_at,
    minhash_signatures,
    build_sorted_tries,
)
from playmart.operators.joins import balanced_join, bloom_semi_join
from playmart.operators.ranking import top_per_group
from playmart.sources.scratch import Workspace, materialize

THRESHOLD = 0.8
RECALL = 0.99999
BLOCK_ITEMS = 1000

# When sizing blocks, an item with more shingles than this counts as multiple items.
_SHINGLES_PER_ITEM = 500
_CONSENSUS_TEXTS = 15
_MAX_MATRIX_ELEMENTS = 1 << 22
_SKETCH_SCHEMA = "id long, version long, content binary, size long, signature binary"


def jaccard_join(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_size: int = words.SHINGLE_WORDS,
    recall: float = RECALL,
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Link texts whose ``shingle_size``-word shingles have Jaccard similarity >= ``threshold``.

    Returns one row per input row, with ``doc_id``, ``class_id`` (the smallest id in its connected
    component), ``n_links`` (the number of other rows linked to it) and ``kept`` (whether its id is
    the class id). Every link is verified exactly and is found with probability at least
    ``recall``, regardless of the other rows in the table.

    A text with fewer than ``shingle_size`` words is a single shingle. Rows with a null id, a null
    text or no words have no links. Duplicate rows link to each other; different texts with the
    same id share their links. Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    verifier = _Exact(Fraction(threshold).limit_denominator(10**6), shingle_size)
    text = F.col("text").cast("string")
    texts = docs.select(
        F.col("doc_id").cast("long").alias("id"),
        F.xxhash64(text).alias("version"),
        text,
    )
    with Workspace(docs.sparkSession, "near-duplicates") as workspace:
        sketches = workspace.store(
            texts.mapInArrow(
                lambda batches: _compute_sketches(batches, shingle_size), _SKETCH_SCHEMA
            )
        )
        items = workspace.store(
            sketches.filter(F.col("content").isNotNull())
            .groupBy("content", "size", "signature")
            .agg(
                F.min("id").alias("item"),
                F.min_by("version", "id").alias("version"),
                F.count("*").alias("copies"),
            )
        )
        depth = depth_for_recall(threshold, recall)
        leaves = workspace.store(build_sorted_tries(items, depth))

        nodes = workspace.store(
            _find_shared_nodes(nodes_at(leaves, depth)), replacing=leaves
        )
        candidates = workspace.store(_group_candidates(nodes, items, texts, workspace))
        candidates = _with_cliques(candidates, block_items, verifier, workspace)
        tiles = _assign_tiles(nodes, candidates, block_items).groupBy("low", "high")
        tile_summaries = tiles.applyInArrow(
            lambda tile: verifier.verify(tile), SUMMARY_SCHEMA
        )
        summaries = workspace.store(
            tile_summaries.union(summarize_cliques(candidates)), replacing=candidates
        )
        result = assign_duplicate_classes(sketches, items, summaries).select(
            F.col("id").alias("doc_id"),
            "class_id",
            "n_links",
            F.col("id").eqNullSafe(F.col("class_id")).alias("kept"),
        )
        return materialize(result, "near-duplicates")


def drop_near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Keep the document with the smallest id in each duplicate class from ``jaccard_join``.

    All columns are preserved. Rows are deduplicated by id, and all rows with a null id are kept.
    """
    duplicate_ids = (
        jaccard_join(docs, threshold).filter(~F.col("kept")).select("doc_id")
    )
    df = alias_passthrough_columns(docs, "doc_id")
    has_id = F.col("doc_id").isNotNull()
    deduplicated = (
        df.filter(has_id)
        .join(duplicate_ids, "doc_id", "left_anti")
        .dropDuplicates(["doc_id"])
    )
    return deduplicated.unionByName(df.filter(~has_id)).select(
        restore_passthrough_columns(docs, "doc_id")
    )


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], shingle_size: int
) -> Iterator[pa.RecordBatch]:
    """Compute the 128-bit ``content`` key, size and MinHash signature of each row's shingle set."""
    for batch in batches:
        for chunk in words.text_chunk_slices(batch["text"]):
            rows = batch[chunk]
            hashes, sizes = words.deduplicate_hashes(
                *words.shingle_hashes(rows["text"], shingle_size)
            )
            nonzero_sizes = sizes[sizes > 0]
            sums = [
                arrays.row_sums(values, nonzero_sizes)
                for values in (hashes, arrays.mix64(hashes))
            ]
            content_keys = arrays.to_binary(
                np.column_stack(sums).ravel(), np.full(len(nonzero_sizes), 16)
            )
            is_invalid = (sizes == 0) | rows["id"].is_null().to_numpy(
                zero_copy_only=False
            )
            indices = pa.array(np.cumsum(sizes > 0) - 1, mask=is_invalid)
            sketch = [
                content_keys.take(indices),
                sizes,
                minhash_signatures(hashes, nonzero_sizes).take(indices),
            ]
            names = ["id", "version", "content", "size", "signature"]
            yield pa.record_batch([rows["id"], rows["version"], *sketch], names)


def _find_shared_nodes(nodes: DataFrame) -> DataFrame:
    """Filter to multi-item nodes, adding their size (``crowd``) and smallest item (``first``)."""
    node_stats = nodes.groupBy("node").agg(
        F.count("*").alias("crowd"), F.min("item").alias("first")
    )
    return balanced_join(nodes, node_stats.filter(F.col("crowd") > 1), "node")


def _group_candidates(
    nodes: DataFrame, items: DataFrame, texts: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return each candidate with its text and ``group``, the smallest item in its largest node."""
    group = F.min_by("first", F.struct(-F.col("crowd"), "first")).alias("group")
    groups = workspace.store(nodes.groupBy("item").agg(group))
    candidate_texts = bloom_semi_join(
        texts.withColumnRenamed("id", "item"), groups, ["item"]
    )
    return (
        groups.join(items.drop("content", "signature"), "item")
        .join(candidate_texts, ["item", "version"])
        .dropDuplicates(["item", "version"])
        .withColumn("is_clique", F.lit(False))
    )


def _block_counts(candidates: DataFrame, block_items: int) -> DataFrame:
    weight = F.sum(F.greatest(F.col("size") / _SHINGLES_PER_ITEM, F.lit(1)))
    num_blocks = F.least(F.ceil(weight / block_items), F.count("*")).cast("int")
    return candidates.groupBy("group").agg(num_blocks.alias("blocks"))


def _with_cliques(
    candidates: DataFrame, block_items: int, verifier: "_Exact", workspace: Workspace
) -> DataFrame:
    """Reassign items close to an oversized group's consensus shingle set to a clique.

    Results are correct for any consensus, so it is computed from a small sample. Cliques are keyed
    by a hash of the consensus, which merges near duplicates that were split across groups.
    """
    oversized_groups = _block_counts(candidates, block_items).filter(
        F.col("blocks") > 1
    )
    if oversized_groups.isEmpty():
        return candidates
    members = balanced_join(
        candidates, oversized_groups, "group", "left_semi", spread_by=["item"]
    )
    samples = top_per_group(members, ["group"], ["version"], _CONSENSUS_TEXTS).groupBy(
        "group"
    )
    group_centres = samples.applyInArrow(
        lambda sample: verifier.consensus(sample), "group long, centre binary"
    )
    with_centres = balanced_join(
        candidates, workspace.store(group_centres), "group", "left", spread_by=["item"]
    )
    is_close = F.arrow_udf(
        lambda texts, centres: verifier.is_close(texts, centres), "boolean"
    )
    text_to_compare = F.when(F.isnotnull("centre"), F.col("text"))
    group = F.when(F.col("is_clique"), F.xxhash64("centre")).otherwise(F.col("group"))
    regrouped = with_centres.withColumn(
        "is_clique", is_close(text_to_compare, "centre")
    ).withColumn("group", group)
    return workspace.store(regrouped.drop("centre"), replacing=candidates)


def _assign_tiles(
    nodes: DataFrame, candidates: DataFrame, block_items: int
) -> DataFrame:
    """Assign each candidate to the tiles that compare it with every group in any of its nodes."""
    block_counts = _block_counts(candidates, block_items)
    with_blocks = balanced_join(candidates, block_counts, "group", spread_by=["item"])
    node_groups = nodes.join(with_blocks, "item").groupBy("node")
    node_groups = node_groups.agg(
        F.collect_set(F.struct("group", "blocks")).alias("present")
    )
    groups_to_compare = F.array_distinct(F.flatten(F.collect_list("present"))).alias(
        "met"
    )
    item_groups = (
        balanced_join(nodes.select("node", "item"), node_groups, "node")
        .groupBy("item")
        .agg(groups_to_compare)
    )
    return into_tiles(item_groups.join(with_blocks, "item"), spread_by="version")


@dataclass(frozen=True)
class _Exact:
    """Exact Jaccard comparisons on full shingle sets."""

    threshold: Fraction
    width: int

    def verify(self, tile: pa.Table) -> pa.Table:
        hashes, sizes = self._sets(tile["text"].combine_chunks())
        rows, columns = tile_block_indices(tile)
        total_sizes = sizes[rows, None] + sizes[columns]
        diff_sizes = total_sizes - 2 * _intersection_sizes(hashes, sizes, rows, columns)
        return summarize_tile(
            tile, *linked_pairs(tile, self._allows(diff_sizes, total_sizes))
        )

    def consensus(self, sample: pa.Table) -> pa.Table:
        """Return the shingles that occur in more than half of the sampled texts."""
        hashes, _ = self._sets(sample["text"].combine_chunks())
        shingles, counts = np.unique(hashes, return_counts=True)
        centre = shingles[2 * counts > sample.num_rows].tobytes()
        return pa.table({"group": sample["group"][:1], "centre": [centre]})

    def is_close(self, texts: pa.Array, centres: pa.Array) -> pa.Array:
        """Check whether each text is close enough to its centre to join the clique.

        A text may differ from the centre by at most its own share of the symmetric difference
        allowed for a linked pair.
        """
        hashes, sizes = self._sets(texts)
        shingle_sets = np.split(hashes, arrays.sizes_to_offsets(sizes)[1:-1])
        diff_sizes = [
            len(
                np.setxor1d(
                    shingles,
                    np.frombuffer(centre or b"", np.uint64),
                    assume_unique=True,
                )
            )
            for shingles, centre in zip(shingle_sets, centres.to_pylist())
        ]
        return pa.array((sizes > 0) & self._allows(np.array(diff_sizes), sizes))

    def _allows(self, diff_sizes: np.ndarray, total_sizes: np.ndarray) -> np.ndarray:
        """Check the Jaccard threshold given each pair's symmetric difference and total size."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return diff_sizes * (denominator + numerator) <= total_sizes * (
            denominator - numerator
        )

    def _sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        chunks = words.text_chunk_slices(texts)
        shingle_sets = [
            words.deduplicate_hashes(*words.shingle_hashes(texts[chunk], self.width))
            for chunk in chunks
        ]
        hashes, sizes = map(np.concatenate, zip(*shingle_sets))
        return hashes, sizes


def _intersection_sizes(
    hashes: np.ndarray, sizes: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices of shared shingles."""
    shingle_ids = pa.array(hashes).dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(shingle_ids) > 1
    shared_mask = is_shared[shingle_ids]
    set_ids = arrays.parent_indices(sizes)[shared_mask]
    shingle_ids = np.cumsum(is_shared)[shingle_ids[shared_mask]] - 1
    overlaps = np.zeros((len(rows), len(columns)), np.int64)
    num_shared = is_shared.sum()
    step = max(_MAX_MATRIX_ELEMENTS // len(sizes), 1)
    for start in range(0, num_shared, step):
        in_chunk = (shingle_ids >= start) & (shingle_ids < start + step)
        incidence = np.zeros((len(sizes), min(step, num_shared - start)), np.float32)
        incidence[set_ids[in_chunk], shingle_ids[in_chunk] - start] = 1
        overlaps += (incidence[rows] @ incidence[columns].T).astype(np.int64)
    return overlaps
