"""Reduce shuffle overhead by packing many small records into a few compressed rows.

Spark adds about a microsecond and twenty bytes per shuffled row, several times the cost of a
record such as a hash or an offset. Each task therefore packs all its records for a shard into one
compressed binary ``parcel``, and Spark groups the parcels by ``shard``.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData

from playmart.llm import arrays

SCHEMA = "shard int, parcel binary, addresses binary"
MAX_FAN_OUT = 4096

_RELAY_BYTES = 8 << 20


@dataclass(frozen=True)
class ShardRouter:
    """Routes packed records from map tasks to a fixed number of ``shards``.

    With more than ``max_fan_out`` shards, a task would have only about one record per shard. In
    that case it packs one parcel per shard range, and an intermediate shuffle stage merges the
    parcels from many tasks and repacks them by destination shard.
    """

    shards: int
    max_fan_out: int = MAX_FAN_OUT

    def pack(self, records: np.ndarray, shard_ids: np.ndarray) -> pa.Table:
        """Pack records into parcels matching ``SCHEMA``, given each record's destination shard."""
        if self.shards <= self.max_fan_out:
            return _pack(records, shard_ids)
        return _pack(
            records, shard_ids // math.isqrt(self.shards), shard_ids.astype(np.uint32)
        )

    def delivered(self, parcels: DataFrame) -> DataFrame:
        """Return the parcels keyed by destination shard, repacking them if necessary."""
        if self.shards <= self.max_fan_out:
            return parcels
        by_range = parcels.hint("rebalance", "shard").sortWithinPartitions("shard")
        return by_range.mapInArrow(_relay, SCHEMA)


def pack_for_shard(shard: int, rows: np.ndarray) -> pa.Table:
    """Pack records into one parcel keyed directly by ``shard``. Empty input yields no parcel."""
    return _pack(rows, np.full(len(rows), shard))


def by_shard(rows: DataFrame, tasks: int) -> GroupedData:
    """Group rows by ``shard``, assigning shards to partitions round-robin to avoid hash skew."""
    return rows.repartitionById(tasks, "shard").groupBy("shard")


def to_record_array(dtype: np.dtype, **fields: np.ndarray | int) -> np.ndarray:
    """Build a record array from field values. The first field determines the length."""
    records = np.zeros(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def unpack(parcels: pa.Table | pa.RecordBatch, dtype: np.dtype) -> np.ndarray:
    """Decompress all parcels into one read-only record array, in no guaranteed order."""
    return np.frombuffer(b"".join(_decompress(parcels["parcel"])), dtype)


def rebatch(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Merge and split batches to about ``target_bytes`` so they produce fewer, larger parcels."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        step = max(batch.num_rows * target_bytes // max(batch.nbytes, 1), 1)
        for start in range(0, batch.num_rows, step):
            buffer.append(batch[start : start + step])
            if sum(chunk.nbytes for chunk in buffer) > target_bytes // 2:
                yield pa.concat_batches(buffer)
                buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _pack(
    rows: np.ndarray, shard_ids: np.ndarray, destinations: np.ndarray | None = None
) -> pa.Table:
    order = arrays.stable_argsort(shard_ids)
    shard_ids = shard_ids[order].astype(np.int32)
    starts, sizes = arrays.find_runs(shard_ids)
    compress = zstandard.ZstdCompressor(level=1).compress

    def compress_by_shard(values: np.ndarray | None) -> pa.Array:
        if values is None:
            return pa.nulls(len(starts), pa.binary())
        values = values.take(order)
        payloads = (
            values[start : start + size].tobytes() for start, size in zip(starts, sizes)
        )
        return pa.array(map(compress, payloads), pa.binary())

    columns = [
        shard_ids[starts],
        compress_by_shard(rows),
        compress_by_shard(destinations),
    ]
    return pa.table(columns, ["shard", "parcel", "addresses"])


def _relay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, _RELAY_BYTES):
        # Shards in the same range may have different record widths.
        by_width: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        for payload, destinations in zip(
            *map(_decompress, (batch["parcel"], batch["addresses"]))
        ):
            shard_ids = np.frombuffer(destinations, np.uint32)
            width = len(payload) // len(shard_ids)
            by_width.setdefault(width, []).append(
                (np.frombuffer(payload, f"V{width}"), shard_ids)
            )
        for chunks in by_width.values():
            yield from _pack(*map(np.concatenate, zip(*chunks))).to_batches()


def _decompress(column: pa.Array | pa.ChunkedArray) -> Iterator[bytes]:
    return map(zstandard.ZstdDecompressor().decompress, column.to_pylist())
