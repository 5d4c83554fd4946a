"""Corpus-wide counts in a fixed-size table that fits in each task's memory."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from playmart.llm import parcels
from playmart.operators.frames import get_shuffle_partitions

_MIN_SLOTS_PER_SHARD = 1024
_COUNT = np.dtype([("slot", "u4"), ("count", "u4")])

MAX_LEVEL = 63


def build_log_count_table(
    df: DataFrame, hash_fn: Callable[[pa.RecordBatch], Iterator[np.ndarray]], bits: int
) -> np.ndarray:
    """Count hashes by their low ``bits`` and return one log-scaled byte per slot.

    The byte is 0 for an empty slot and increases by two each time the count doubles. Counts are
    pre-aggregated in each task, so a frequent hash costs no more to shuffle than a rare one.
    """
    num_slots = 1 << bits
    shard_size = max(
        -(-num_slots // get_shuffle_partitions(df.sparkSession)), _MIN_SLOTS_PER_SHARD
    )
    router = parcels.ShardRouter(-(-num_slots // shard_size))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_slots, np.uint32)
        for batch in batches:
            for hashes in hash_fn(batch):
                np.add.at(counts, slot_indices(hashes, counts), np.uint32(1))
        slots = np.flatnonzero(counts > 0)
        records = parcels.to_record_array(
            _COUNT, slot=slots % shard_size, count=counts[slots]
        )
        yield from router.pack(records, slots // shard_size).to_batches()

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shard_size)
        for batch in batches:
            counts = parcels.unpack(batch, _COUNT)
            totals += np.bincount(counts["slot"], counts["count"], shard_size)
        levels = np.minimum(2 * np.log2(totals + 1), MAX_LEVEL).astype(np.uint8)
        yield pa.record_batch(
            {"shard": batch["shard"][:1], "levels": [levels.tobytes()]}
        )

    shards = router.delivered(df.mapInArrow(count_partition, parcels.SCHEMA)).groupBy(
        "shard"
    )
    table = np.zeros((router.shards, shard_size), np.uint8)
    for shard, levels in shards.applyInArrow(
        merge_counts, "shard int, levels binary"
    ).collect():
        table[shard] = np.frombuffer(levels, np.uint8)
    return table.ravel()[:num_slots]


def slot_indices(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Return the table slot index of each hash."""
    return hashes.astype(np.int64) & (len(table) - 1)
