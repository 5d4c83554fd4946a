"""A MinHash LSH forest (Bawa, Condie and Ganesan, 2005), stored as one sorted table.

Each signature is split into one label of ``DEPTH`` digits per tree. Sorted by label, a tree's
entries are the leaves of its prefix trie from left to right, and a node is a contiguous range with
a common prefix, so a single sort supports every prefix length. Two sets with Jaccard similarity
``s`` share a node at depth ``k`` of a tree with probability ``s ** k``.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm import arrays

NUM_TREES = 32
DEPTH = 8

_DIGITS = NUM_TREES * DEPTH
_DIGIT_BYTES = 2


def minhash_signatures(hashes: np.ndarray, set_sizes: np.ndarray) -> pa.BinaryArray:
    """Compute each set's MinHash signature as 16-bit digits. Sets must be non-empty."""
    elements = hashes.astype(np.uint32)
    starts = arrays.sizes_to_offsets(set_sizes)[:-1]
    multipliers = arrays.mix64(np.arange(1, _DIGITS + 1)).astype(np.uint32) | 1
    digits = np.zeros((len(set_sizes), _DIGITS), "<u2")
    for i, multiplier in enumerate(multipliers):
        digits[:, i] = np.minimum.reduceat(elements * multiplier, starts)
    return arrays.to_binary(
        digits.ravel(), np.full(len(set_sizes), _DIGITS * _DIGIT_BYTES)
    )


def collision_probability(similarity: float, depth: int) -> float:
    """Return the probability that two sets share a ``depth``-digit prefix in at least one tree."""
    return -math.expm1(NUM_TREES * math.log1p(-min(similarity**depth, 1 - 1e-15)))


def depth_for_recall(threshold: float, recall: float) -> int:
    """Return the longest prefix length that achieves ``recall`` at ``threshold``, or else 1.

    Collision probability increases with similarity, so pairs at the threshold are the worst case.
    Averaging recall over all pairs would let a large group of near duplicates outweigh them.
    """
    depth = DEPTH
    while depth > 1 and collision_probability(threshold, depth) < recall:
        depth -= 1
    return depth


def build_sorted_tries(items: DataFrame, min_depth: int) -> DataFrame:
    """Build the sorted leaves of all tries from rows of ``item`` and ``signature``.

    Each leaf has a ``label`` and ``shares``, the length in digits of its longest common prefix with
    an adjacent leaf. Leaves that share fewer than ``min_depth`` digits are pruned.
    """
    label_bytes = DEPTH * _DIGIT_BYTES
    labels = [
        F.concat(
            F.lit(bytes([tree])),
            F.substring("signature", tree * label_bytes + 1, label_bytes),
        )
        for tree in range(NUM_TREES)
    ]

    def filter_by_shared_prefix(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label = arrays.from_binary(batch["label"])[0].reshape(batch.num_rows, -1)
            differs = np.column_stack(
                [label[1:] != label[:-1], np.ones(len(label) - 1, bool)]
            )
            prefix_lengths = (differs.argmax(axis=1) - 1) // _DIGIT_BYTES
            # The first and last leaves have neighbours in other batches, so assume a full match.
            shared_depth = np.maximum(
                np.append(DEPTH, prefix_lengths), np.append(prefix_lengths, DEPTH)
            )
            yield batch.append_column("shares", pa.array(shared_depth)).filter(
                shared_depth >= min_depth
            )

    leaves = items.select(F.explode(F.array(*labels)).alias("label"), "item")
    schema = "label binary, item long, shares long"
    return leaves.orderBy("label", "item").mapInArrow(filter_by_shared_prefix, schema)


def nodes_at(leaves: DataFrame, depth: int) -> DataFrame:
    """Return (``node``, ``item``) rows for the nodes at ``depth`` that may hold multiple items."""
    node = F.xxhash64(F.substring("label", 1, 1 + depth * _DIGIT_BYTES))
    return leaves.filter(F.col("shares") >= depth).select(node.alias("node"), "item")
