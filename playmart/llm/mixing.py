"""Mix sources to target weights by proportionate-fair (Pfair) scheduling.

Each source's documents are shuffled, concatenated and split into fixed-size blocks. Block ``j``
(zero-based) of a source with weight ``w`` is released in slot ``floor(j / w)`` and is due before
slot ``ceil((j + 1) / w)``. Each slot is assigned to the released block with the earliest deadline.
After any number of slots ``t``, each source therefore deviates from ``w * t`` by less than one
block (Baruah et al., "Proportionate Progress", 1996).

When weights are integer slot counts per period, the schedule is periodic. Only one period is
computed, and each document's slot is derived from it arithmetically.
"""

import heapq
import math
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.llm import arrays
from playmart.llm.columns import restore_passthrough_columns, alias_passthrough_columns
from playmart.operators.frames import get_shuffle_partitions

BLOCK_BYTES = 2048
MAX_LOSS = 0.2
MAX_SOURCES = 10_000

_MIN_PERIOD = 10_000
_SLOTS_PER_SOURCE = 100
_STRIPES_PER_TASK = 8
_INPUT_COLUMNS = ("doc_id", "text", "source")

Source = str | None


def build_pfair_schedule(slot_counts: Sequence[int]) -> list[int]:
    """Return the source of each slot in one period, where source ``i`` gets ``slot_counts[i]``."""
    period = sum(slot_counts)
    pending = [(0, source, 0) for source, count in enumerate(slot_counts) if count]
    released: list[tuple[int, int, int]] = []
    schedule = []
    for slot in range(period):
        while pending and pending[0][0] <= slot:
            _, source, block = heapq.heappop(pending)
            deadline = -(-(block + 1) * period // slot_counts[source])
            heapq.heappush(released, (deadline, source, block))
        _, source, block = heapq.heappop(released)
        heapq.heappush(
            pending, ((block + 1) * period // slot_counts[source], source, block + 1)
        )
        schedule.append(source)
    return schedule


def unimax_weights(capacities: np.ndarray, budget: float) -> np.ndarray:
    """Allocate ``budget`` as evenly as the sources' ``capacities`` allow (UniMax, one epoch)."""
    allocations = np.zeros(len(capacities))
    for num_allocated, source in enumerate(np.argsort(capacities, kind="stable")):
        allocations[source] = min(
            capacities[source], budget / (len(capacities) - num_allocated)
        )
        budget -= allocations[source]
    return allocations


def mix_sources(
    docs: DataFrame,
    weights: Mapping[Source, float] | None = None,
    max_loss: float = MAX_LOSS,
    block_bytes: int = BLOCK_BYTES,
    seed: int = 0,
    max_sources: int = MAX_SOURCES,
) -> DataFrame:
    """Schedule documents into a mixture weighted by ``source``. No row is dropped or duplicated.

    Args:
        weights: each source's target share of bytes; unlisted sources get zero. The mixture ends
            when any source is exhausted, so the proportions hold through the last slot.
        max_loss: if ``weights`` is omitted, the largest sources are downsampled towards the mean
            size, losing at most this fraction of the corpus. The others are included in full:
            their weights are rounded up, and their unused slots stay empty.

    Adds or overwrites these columns:
        target_weight: the source's weight, rounded to an integer number of slots per period.
        byte_offset: the document's start offset within its source, which determines its block.
        slot: the block's position in the mixture; null for a source with zero weight.
        release, deadline: the half-open range of slots in which the block may be scheduled.
        selected: whether the slot is within the mixture's length.

    The mixture is the selected rows ordered by ``slot, byte_offset``. A document's size is its
    UTF-8 byte length plus one separator, so a null or empty text has size 1 and a very long one
    spans several blocks. Null is treated as a regular source. Deadline ties are broken by source
    sort order, and duplicate rows are placed consecutively. Raises ``ValueError`` if there are
    more than ``max_sources`` sources.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    shuffle_key = F.xxhash64(F.lit(seed), "doc_id", "text")
    df = alias_passthrough_columns(docs, *_INPUT_COLUMNS).withColumns(
        {"size": size, "draw": shuffle_key}
    )
    names, sizes = _source_sizes(df, max_sources)
    block_counts = -(-sizes // block_bytes)
    if weights is None:
        capped_total = np.minimum(
            block_counts, math.ceil(block_counts.sum() / max(len(block_counts), 1))
        ).sum()
        budget = max(int(capped_total), math.ceil((1 - max_loss) * block_counts.sum()))
        slot_counts, mixture_length = _allocate_slots_for_quotas(
            np.ceil(unimax_weights(block_counts, budget)).astype(np.int64), block_counts
        )
    else:
        slot_counts = _allocate_slots(
            np.array([weights.get(name, 0) for name in names], float)
        )
        slots_until_exhausted = (
            block_counts[slot_counts > 0]
            * slot_counts.sum()
            // slot_counts[slot_counts > 0]
        )
        mixture_length = min(slots_until_exhausted.tolist(), default=0)
    period = int(slot_counts.sum())

    num_stripes = _STRIPES_PER_TASK * get_shuffle_partitions(docs.sparkSession)
    sources = {
        "name": pa.array(names, pa.string()),
        "number": np.arange(len(names)),
        "tickets": slot_counts,
        "stripes": np.ceil(num_stripes * (sizes / max(sizes.sum(), 1))).astype(
            np.int64
        ),
    }
    sources = F.broadcast(docs.sparkSession.createDataFrame(pa.table(sources)))
    docs_with_offsets = _with_offsets(
        df.join(sources, F.col("source").eqNullSafe(F.col("name")))
    )
    return _with_slots(docs_with_offsets, slot_counts, block_bytes).select(
        restore_passthrough_columns(
            docs,
            *_INPUT_COLUMNS,
            target_weight=F.col("tickets") / max(period, 1),
            byte_offset=F.col("byte_offset"),
            slot=F.col("slot"),
            release=F.expr(f"block * {period} div nullif(tickets, 0)"),
            deadline=F.expr(f"((block + 1) * {period} - 1) div nullif(tickets, 0) + 1"),
            selected=F.coalesce(F.col("slot") < mixture_length, F.lit(False)),
        )
    )


def _source_sizes(df: DataFrame, max_sources: int) -> tuple[list[Source], np.ndarray]:
    totals = df.groupBy("source").agg(F.sum("size").alias("size"))
    totals = totals.limit(max_sources + 1).toArrow().sort_by("source")
    if totals.num_rows > max_sources:
        raise ValueError(
            f"more than {max_sources} sources; group them or raise max_sources"
        )
    return totals["source"].to_pylist(), totals["size"].to_numpy()


def _allocate_slots(weights: np.ndarray) -> np.ndarray:
    """Convert weights to integer slot counts per period, at least one for any positive weight."""
    if not np.isfinite(weights).all() or (weights < 0).any():
        raise ValueError("weights must be finite and not negative")
    if not weights.any():
        return np.zeros(len(weights), np.int64)
    period = _period_length(len(weights))
    slot_counts = np.maximum(
        np.rint(weights / weights.sum() * period), weights > 0
    ).astype(np.int64)
    return slot_counts // np.gcd.reduce(slot_counts)


def _allocate_slots_for_quotas(
    quotas: np.ndarray, block_counts: np.ndarray
) -> tuple[np.ndarray, int]:
    """Return the slot counts per period and the mixture length that meets every block quota.

    Fully included sources are rounded up, at the expense of downsampled ones.
    """
    if not quotas.any():
        return np.zeros(len(quotas), np.int64), 0
    slot_counts, remainders = np.divmod(
        quotas * _period_length(len(quotas)), quotas.sum()
    )
    slot_counts += (quotas == block_counts) & (remainders > 0)
    slot_counts //= np.gcd.reduce(slot_counts)
    last_deadlines = -(-quotas * slot_counts.sum() // slot_counts)
    return slot_counts, int(last_deadlines.max())


def _period_length(num_sources: int) -> int:
    return max(_MIN_PERIOD, _SLOTS_PER_SOURCE * num_sources)


def _with_offsets(df: DataFrame) -> DataFrame:
    """Add each document's ``byte_offset`` within its source.

    To avoid skew, each source is hash-partitioned into stripes in proportion to its size, which
    spreads a dominant source's running sum over many tasks. The collected stripe totals are small:
    one row per source plus a few per shuffle partition.
    """
    df = df.withColumn("stripe", F.pmod("draw", "stripes"))
    totals = df.groupBy("number", "stripe").agg(F.sum("size").alias("total")).toArrow()
    totals = totals.sort_by([("number", "ascending"), ("stripe", "ascending")])
    offsets = arrays.sizes_to_offsets(totals["total"].to_numpy())[:-1]
    source_starts, stripe_counts = arrays.find_runs(totals["number"].to_numpy())
    stripe_offsets = totals.append_column(
        "start", pa.array(offsets - np.repeat(offsets[source_starts], stripe_counts))
    )

    window = Window.partitionBy("number", "stripe").orderBy("draw")
    running_total = F.sum("size").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.join(
        F.broadcast(df.sparkSession.createDataFrame(stripe_offsets)),
        ["number", "stripe"],
    ).withColumn("byte_offset", F.col("start") + running_total - F.col("size"))


def _with_slots(df: DataFrame, slot_counts: np.ndarray, block_bytes: int) -> DataFrame:
    """Add each document's ``slot``. Only one period is broadcast, regardless of corpus size."""
    schedule = np.array(build_pfair_schedule(slot_counts.tolist()), np.int64)
    slot_lookup = {
        "number": arrays.parent_indices(slot_counts),
        "turn": arrays.concat_ranges(0, slot_counts),
        "first_slot": arrays.stable_argsort(schedule),
    }
    slot_lookup = F.broadcast(df.sparkSession.createDataFrame(pa.table(slot_lookup)))
    return (
        df.withColumn("block", F.expr(f"byte_offset div {int(block_bytes)}"))
        .withColumn("turn", F.try_mod("block", "tickets"))
        .join(slot_lookup, ["number", "turn"], "left")
        .withColumn(
            "slot",
            F.expr(f"block div nullif(tickets, 0) * {len(schedule)} + first_slot"),
        )
    )
