"""Remove duplicate substrings using a distributed suffix array.

A *window* is the first ``length`` bytes of a suffix, and its *anchor* is its minimizer: the
minimum hash of the short substrings it contains. Equal windows have equal anchors, so the suffix
array can be partitioned by anchor and each partition sorted independently. Adjacent windows
usually share an anchor and are shuffled together as one *segment* of text.

Documents are shuffled once, into size-bounded document shards (``home`` in the records). Then:

1. Each document shard emits its anchors and receives those that occur more than once globally.
   A suffix with a unique anchor has no duplicates, so it needn't be shuffled or sorted.
2. Each document shard deduplicates its remaining segments and sends them to their suffix array
   partitions. To avoid skew, the windows of a hot anchor are routed individually by content.
3. Each partition is sorted with deep-shallow sort. In every run of equal windows, those that
   aren't from the earliest document are reported back to their document shards.
4. Each document shard removes the reported windows from its documents.

Hashes are used only for partitioning. Window equality is checked on the actual bytes.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm import arrays, parcels
from playmart.llm.suffix_sort import Suffixes
from playmart.operators.frames import compute_partition_count

LENGTH = 50
DOC_SHARD_BYTES = 8 << 20

# An anchor with more segments than this is treated as a hot key.
HOT_ANCHOR_THRESHOLD = 4096

_BYTES_PER_ROW = 32
_MAX_WINDOWS = 32
_MAX_DOC_ID = np.iinfo(np.int64).max

_ANCHOR_DTYPE = np.dtype([("anchor", "u8"), ("segments", "u4"), ("home", "u4")])
_SHARED_ANCHOR_DTYPE = np.dtype([("anchor", "u8"), ("crowded", "i1")])
_RESPONSE_DTYPE = np.dtype([("number", "u4"), ("repeated", "u4")])
_RESULT_SCHEMA = "doc_id long, n_bytes long, kept binary, removed array<struct<start: long, end: long>>"


def remove_repeated_substrings(
    docs: DataFrame,
    length: int = LENGTH,
    home_bytes: int = DOC_SHARD_BYTES,
    crowd: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every ``length``-byte substring that also occurs under a smaller ``doc_id``.

    Texts are encoded as UTF-8, and duplicates are matched against the original input. Returns one
    row per input row: ``doc_id``, ``n_bytes``, the ``removed`` spans (maximal, end exclusive) and
    the ``kept`` bytes, which may start or end in the middle of a character.

    Null texts are treated as empty, and texts shorter than ``length`` are kept. Duplicates within
    a document, or across rows with the same id, are kept. Null ids sort last. Task memory scales
    with ``home_bytes`` (the document shard size) or the longest text. ``crowd`` is the hot anchor
    threshold. Other columns are ignored.
    """
    if length < 8:
        raise ValueError("length must be at least 8")
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    texts = docs.select(F.col("doc_id").cast("long"), text.alias("text"))
    total_bytes = texts.agg(F.sum(F.octet_length("text") + _BYTES_PER_ROW)).first()[0]
    router = parcels.ShardRouter(
        compute_partition_count(docs.sparkSession, total_bytes, home_bytes)
    )
    processor = _ShardProcessor(length, router, crowd)

    shard_id = F.pmod(F.xxhash64("doc_id", "text"), router.shards).cast("int")
    sharded_docs = texts.withColumn("shard", shard_id)
    by_shard = partial(parcels.by_shard, tasks=router.shards)

    def apply_per_shard(df: DataFrame, func: Callable[..., pa.Table]) -> DataFrame:
        output = by_shard(df).applyInArrow(lambda table: func(table), parcels.SCHEMA)
        return router.delivered(output)

    def cogroup_with_docs(
        df: DataFrame, func: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        cogrouped = by_shard(sharded_docs).cogroup(by_shard(df))
        return cogrouped.applyInArrow(
            lambda shard_docs, messages: func(shard_docs, messages), schema
        )

    shared_anchors = apply_per_shard(
        apply_per_shard(sharded_docs, processor.list_anchors), processor.find_shared
    )
    segments = router.delivered(
        cogroup_with_docs(shared_anchors, processor.send, parcels.SCHEMA)
    )
    responses = apply_per_shard(segments, processor.sort_part)
    shard_messages = shared_anchors.withColumn("is_answer", F.lit(False))
    shard_messages = shard_messages.unionByName(
        responses.withColumn("is_answer", F.lit(True))
    )
    return cogroup_with_docs(shard_messages, processor.cut, _RESULT_SCHEMA)


@dataclass(frozen=True)
class _Segments:
    """Byte ranges of ``data``, each with up to 32 windows and the earliest document containing it.

    A segment's result is a bitmask in which bit ``i`` is set if an earlier document contains
    window ``i``.
    """

    data: np.ndarray
    length: int
    starts: np.ndarray
    windows: np.ndarray
    documents: np.ndarray

    def __getitem__(self, indices: np.ndarray) -> "_Segments":
        columns = (self.starts[indices], self.windows[indices], self.documents[indices])
        return _Segments(self.data, self.length, *columns)

    def contents(self) -> np.ndarray:
        """Return one row per segment: its zero-padded bytes, followed by its window count."""
        width = self.length + _MAX_WINDOWS
        padded = np.concatenate([self.data, np.zeros(width, np.uint8)])
        rows = np.lib.stride_tricks.sliding_window_view(padded, width)[self.starts]
        rows *= np.tri(_MAX_WINDOWS + 1, width, self.length - 2, np.uint8)[self.windows]
        rows[:, -1] = self.windows
        return rows


class _DistinctSegments:
    """Deduplicates segments into ``distinct`` and maps their results back to all input segments."""

    def __init__(self, segments: _Segments):
        rows = segments.contents()
        encoded = arrays.to_binary(
            rows.ravel(), np.full(*rows.shape)
        ).dictionary_encode()
        self._segments = segments
        self._group = encoded.indices.to_numpy()
        self.chosen = np.zeros(len(encoded.dictionary), np.int64)
        self.chosen[self._group] = np.arange(len(rows))
        self.distinct = segments[self.chosen]
        np.minimum.at(self.distinct.documents, self._group, segments.documents)

    def for_all(self, masks: np.ndarray) -> np.ndarray:
        is_duplicate = self._segments.documents > self.distinct.documents[self._group]
        return np.where(
            is_duplicate, (1 << self._segments.windows) - 1, masks[self._group]
        )


class _DocumentShard:
    """A shard's concatenated documents, ordered deterministically across steps and retries."""

    def __init__(self, docs: pa.Table, length: int, num_shards: int):
        docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.ids = docs["doc_id"].combine_chunks()
        self.data, self.sizes = arrays.from_binary(docs["text"].combine_chunks())
        self.offsets = arrays.sizes_to_offsets(self.sizes)
        chunk_segments = [
            self._split(chunk, length)
            for chunk in arrays.chunk_slices(self.sizes, 1 << 16)
        ]
        starts, window_counts, hashes = map(np.concatenate, zip(*chunk_segments))
        doc_ids = self.ids.fill_null(_MAX_DOC_ID).to_numpy()[self.row_at(starts)]
        self.segments = _Segments(self.data, length, starts, window_counts, doc_ids)
        # The upper 32 bits of an anchor hold its shard id.
        self.anchors = (hashes >> 32) % num_shards << 32 | hashes & 0xFFFFFFFF

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return self.offsets.searchsorted(positions, "right") - 1

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.Table:
        """Return the documents with the given sorted, non-overlapping spans removed."""
        boundaries = np.column_stack([starts, ends]).ravel()
        run_lengths = np.diff(boundaries, prepend=0, append=len(self.data))
        kept_bytes = self.data[
            np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        ]
        rows = self.row_at(starts)
        span_counts = np.bincount(rows, minlength=len(self.sizes))
        spans = [starts - self.offsets[rows], ends - self.offsets[rows]]
        result = {
            "doc_id": self.ids,
            "n_bytes": self.sizes,
            "kept": arrays.to_binary(
                kept_bytes, self.sizes - arrays.row_sums(ends - starts, span_counts)
            ),
            "removed": arrays.to_lists(
                pa.StructArray.from_arrays(spans, ["start", "end"]), span_counts
            ),
        }
        return pa.table(result)

    def _split(
        self, rows: slice, length: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split the rows into segments and return their offsets, window counts and anchor hashes."""
        offsets = self.offsets[rows.start : rows.stop + 1]
        minimizers = _window_minimizers(self.data[offsets[0] : offsets[-1]], length)
        doc_starts = offsets[:-1] - offsets[0]
        window_limits = doc_starts + np.maximum(self.sizes[rows] - length + 1, 0)
        is_boundary = np.zeros(offsets[-1] - offsets[0] + 1, bool)
        is_boundary[1 : len(minimizers)] = minimizers[1:] != minimizers[:-1]
        is_boundary[doc_starts] = is_boundary[window_limits] = True
        boundaries = np.flatnonzero(is_boundary)
        in_bounds = (
            boundaries[:-1]
            < window_limits[doc_starts.searchsorted(boundaries[:-1], "right") - 1]
        )
        starts = boundaries[:-1][in_bounds]
        stops = boundaries[1:][in_bounds]
        segment_counts = -((starts - stops) // _MAX_WINDOWS)
        starts = np.repeat(
            starts, segment_counts
        ) + _MAX_WINDOWS * arrays.concat_ranges(0, segment_counts)
        window_counts = np.minimum(
            np.repeat(stops, segment_counts) - starts, _MAX_WINDOWS
        )
        return starts + offsets[0], window_counts, arrays.mix64(minimizers[starts])


class _SuffixQueries:
    """The segments a document shard must look up in the suffix array, given its shared anchors."""

    def __init__(self, home: _DocumentShard, shared_anchors: np.ndarray):
        shared_anchors = shared_anchors.take(np.argsort(shared_anchors["anchor"]))
        hot_flags = arrays.lookup_sorted(
            home.anchors, shared_anchors["anchor"].copy(), shared_anchors["crowded"], -1
        )
        shared_indices = np.flatnonzero(hot_flags >= 0)
        self._whole = _DistinctSegments(home.segments[shared_indices])
        self._starts = home.segments.starts[shared_indices]
        distinct_segments = self._whole.distinct
        source_indices = shared_indices[self._whole.chosen]

        self._counts = np.where(hot_flags[source_indices], distinct_segments.windows, 1)
        parents = arrays.parent_indices(self._counts)
        self._shifts = arrays.concat_ranges(0, self._counts)
        subsegments = distinct_segments[parents]
        subsegments.starts[:] += self._shifts
        subsegments.windows[hot_flags[source_indices[parents]] > 0] = 1
        self._pieces = _DistinctSegments(subsegments)

        source_indices = source_indices[parents[self._pieces.chosen]]
        self.segments = self._pieces.distinct
        self.anchors = home.anchors[source_indices]
        self.crowded = hot_flags[source_indices] > 0

    def repeated_windows(self, responses: np.ndarray) -> np.ndarray:
        """Return the sorted offsets of the shard's windows that occur in an earlier document."""
        masks = np.zeros(len(self.anchors), np.int64)
        masks[responses["number"]] = responses["repeated"]
        masks = arrays.row_sums(
            self._pieces.for_all(masks) << self._shifts, self._counts
        )
        masks = self._whole.for_all(masks).astype("<u4")
        set_bits = np.flatnonzero(
            np.unpackbits(masks.view(np.uint8), bitorder="little").view(bool)
        )
        return self._starts[set_bits >> 5] + (set_bits & 31)


@dataclass(frozen=True)
class _ShardProcessor:
    """Per-shard Arrow functions, one for each step of the algorithm."""

    length: int
    route: parcels.ShardRouter
    crowd: int

    @property
    def _segment(self) -> np.dtype:
        content_field = ("content", "u1", self.length + _MAX_WINDOWS)
        return np.dtype(
            [content_field, ("document", "i8"), ("home", "u4"), ("number", "u4")]
        )

    def list_anchors(self, docs: pa.Table) -> pa.Table:
        anchors = np.sort(self._home(docs).anchors)
        run_starts, counts = arrays.find_runs(anchors)
        shard_id = docs["shard"][0].as_py()
        records = parcels.to_record_array(
            _ANCHOR_DTYPE, anchor=anchors[run_starts], segments=counts, home=shard_id
        )
        return self.route.pack(records, records["anchor"] >> 32)

    def find_shared(self, messages: pa.Table) -> pa.Table:
        anchors = parcels.unpack(messages, _ANCHOR_DTYPE)
        anchors = anchors.take(arrays.stable_argsort(anchors["anchor"] & 0xFFFFFFFF))
        _, shard_counts = arrays.find_runs(anchors["anchor"])
        totals = np.repeat(
            arrays.row_sums(anchors["segments"].astype(np.int64), shard_counts),
            shard_counts,
        )
        anchors = anchors.compress(totals > 1)
        totals = totals[totals > 1]
        records = parcels.to_record_array(
            _SHARED_ANCHOR_DTYPE, anchor=anchors["anchor"], crowded=totals > self.crowd
        )
        return self.route.pack(records, anchors["home"])

    def send(self, docs: pa.Table, shared_anchors: pa.Table) -> pa.Table:
        queries = _SuffixQueries(
            self._home(docs), parcels.unpack(shared_anchors, _SHARED_ANCHOR_DTYPE)
        )
        contents = queries.segments.contents()
        target_shards = queries.anchors >> 32
        multipliers = arrays.mix64(np.arange(1, self.length + 1))
        hashes = np.einsum(
            "ij,j->i", contents[queries.crowded, : self.length], multipliers
        )
        target_shards[queries.crowded] = arrays.mix64(hashes) % self.route.shards
        segments = parcels.to_record_array(
            self._segment,
            content=contents,
            document=queries.segments.documents,
            home=docs["shard"][0].as_py(),
            number=np.arange(len(contents)),
        )
        return self.route.pack(segments, target_shards)

    def sort_part(self, messages: pa.Table) -> pa.Table:
        rows = parcels.unpack(messages, self._segment)
        contents = rows["content"]
        width = contents.shape[1]
        window_counts = contents[:, -1].astype(np.int64)
        data = contents.ravel()
        starts = np.arange(len(rows)) * width
        deduped = _DistinctSegments(
            _Segments(data, self.length, starts, window_counts, rows["document"])
        )
        min_doc_ids = np.zeros(len(rows), np.int64)
        min_doc_ids[deduped.chosen] = deduped.distinct.documents

        suffixes = Suffixes(data, self.length)
        suffix_array = suffixes.sort(
            arrays.concat_ranges(deduped.distinct.starts, deduped.distinct.windows)
        )
        run_starts, run_lengths = suffixes.equal_runs(suffix_array)
        doc_ids = min_doc_ids[suffix_array // width]
        duplicate_starts = suffix_array[
            doc_ids > np.repeat(np.minimum.reduceat(doc_ids, run_starts), run_lengths)
        ]

        masks = np.zeros(len(rows), np.int64)
        np.add.at(masks, duplicate_starts // width, 1 << duplicate_starts % width)
        masks = deduped.for_all(masks[deduped.chosen])
        responses = parcels.to_record_array(
            _RESPONSE_DTYPE, number=rows["number"], repeated=masks
        )
        return self.route.pack(responses.compress(masks > 0), rows["home"][masks > 0])

    def cut(self, docs: pa.Table, messages: pa.Table) -> pa.Table:
        shard = self._home(docs)
        is_response = messages["is_answer"].to_numpy()
        queries = _SuffixQueries(
            shard, parcels.unpack(messages.filter(~is_response), _SHARED_ANCHOR_DTYPE)
        )
        window_starts = queries.repeated_windows(
            parcels.unpack(messages.filter(is_response), _RESPONSE_DTYPE)
        )

        rows = arrays.parent_indices(np.diff(window_starts.searchsorted(shard.offsets)))
        run_starts, run_lengths = arrays.find_runs(
            rows, np.cumsum(np.diff(window_starts, prepend=0) > self.length)
        )
        return shard.without(
            window_starts[run_starts],
            window_starts[run_starts + run_lengths - 1] + self.length,
        )

    def _home(self, docs: pa.Table) -> _DocumentShard:
        return _DocumentShard(docs, self.length, self.route.shards)


def _window_minimizers(data: np.ndarray, length: int) -> np.ndarray:
    """Return each window's minimum hash over its substrings of about half the window length."""
    if len(data) < length:
        return np.zeros(0, np.uint64)
    num_blocks = max(length // 16, -((_MAX_WINDOWS - 1 - length) // 8), 1)
    block_hashes = arrays.uint64_windows(data)[: len(data) - 7] * arrays.GOLDEN_GAMMA
    block_hashes ^= block_hashes >> 32
    hashes = np.zeros(len(data) - 8 * num_blocks + 1, np.uint64)
    for block in range(num_blocks):
        hashes += block_hashes[8 * block : 8 * block + len(hashes)]
        hashes *= arrays.GOLDEN_GAMMA
    width = 1
    target_width = length - 8 * num_blocks + 1
    while width < target_width:
        step = min(width, target_width - width)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        width += step
    return hashes
