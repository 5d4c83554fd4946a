"""Exact set-similarity self-join that finds sets with high Jaccard similarity to an earlier set.

Uses the PPJoin filters (Xiao et al., 2008). With tokens in a global order, rarest first, two sets
can match only if they share a *prefix* token, have a similar *length*, and have enough tokens
left after that token's *position*. A bitmap filter (Sandes et al., 2017) prunes most remaining
pairs locally during candidate generation. The rest are verified.

A set needs only one earlier match, so the first pass verifies only the best candidate per token.
Unmatched sets with candidates remaining continue to later passes with higher limits. A large
cluster of near-duplicates therefore costs about one comparison per member. Each pass carries its
few unchecked entries over to the next, so the full index is built only once.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm import arrays, parcels
from playmart.llm.words import text_chunk_slices
from playmart.operators.frames import compute_partition_count, union_all
from playmart.operators.joins import balanced_join, bloom_semi_join
from playmart.sources.scratch import Workspace

TOKEN_BITS = 48
SHARD_ENTRIES = 500_000

# Composite key that identifies a set and determines which of two sets is earlier.
KEY_COLUMNS = ["document", "place"]

_PARTNER_KEY_COLUMNS = ["partner_document", "partner_place"]
_CANDIDATE_SCHEMA = (
    "document long, place long, partner_document long, partner_place long, more boolean"
)
_TOKEN_BYTES = TOKEN_BITS // 8
_GROWTH_PER_PASS = 256
_MIN_CHOICE = 16
_POSTING_BYTES = 12 << 20

# Pairs are compared in the size class of the larger set. Class c has bitmaps of 2**c words.
_CLASS_LIMITS = 64 << np.arange(6)
_CLASSES = len(_CLASS_LIMITS) + 1


def pack_sets(tokens: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    """Pack each set into a binary value, keeping the low ``TOKEN_BITS`` of each token."""
    low_bytes = np.ndarray(
        len(tokens), f"V{_TOKEN_BYTES}", tokens.astype("<u8"), strides=(8,)
    )
    return arrays.to_binary(low_bytes.copy().view(np.uint8), sizes * _TOKEN_BYTES)


def store_sets(sets_df: DataFrame, threshold: float, workspace: Workspace) -> DataFrame:
    """Store rows with packed ``tokens`` so that their ``prefix`` can be read without the rest."""
    size = F.octet_length("tokens") / _TOKEN_BYTES
    prefix_bytes = ((size - F.ceil(size * threshold) + 1) * _TOKEN_BYTES).cast("int")
    split_columns = {
        "prefix": F.substr("tokens", F.lit(1), prefix_bytes),
        "rest": F.substr("tokens", prefix_bytes + 1),
    }
    stored_df = workspace.store(sets_df.withColumns(split_columns).drop("tokens"))
    return stored_df.withColumn("tokens", F.concat(*split_columns)).drop("rest")


def find_later_duplicates(
    sets_df: DataFrame,
    threshold: float,
    workspace: Workspace,
    shard_entries: int = SHARD_ENTRIES,
) -> DataFrame:
    """Return the ``KEY_COLUMNS`` of each row whose packed ``tokens`` match an earlier row's.

    ``sets_df`` must come from ``store_sets`` and contain no identical sets.
    """
    filters = _JaccardFilters(
        *Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
    )
    search = _CandidateSearch(
        filters, *_plan_shards(sets_df.select("prefix"), shard_entries)
    )
    probes_df = sets_df = sets_df.select(*KEY_COLUMNS, "tokens")
    matched_dfs, pass_df, limit = [], None, 1
    while True:
        pass_df = workspace.store(
            search.run(probes_df, pass_df, limit), replacing=pass_df
        )
        grouped_pairs = pass_df.filter(F.isnull("shard")).groupBy(
            *KEY_COLUMNS, *_PARTNER_KEY_COLUMNS
        )
        candidates_df = workspace.store(
            grouped_pairs.agg(F.bool_or("more").alias("more"))
        )
        keys_df = (
            candidates_df.select(KEY_COLUMNS)
            .union(candidates_df.select(_PARTNER_KEY_COLUMNS))
            .distinct()
        )
        candidate_sets_df = workspace.store(
            bloom_semi_join(sets_df, keys_df, KEY_COLUMNS).join(
                keys_df, KEY_COLUMNS, "left_semi"
            )
        )
        matched_dfs.append(
            workspace.store(
                _verify_candidates(candidates_df, candidate_sets_df, filters)
            )
        )
        pending_df = (
            candidates_df.filter("more")
            .select(KEY_COLUMNS)
            .distinct()
            .join(matched_dfs[-1], KEY_COLUMNS, "anti")
        )
        probes_df = workspace.store(
            candidate_sets_df.join(pending_df, KEY_COLUMNS, "left_semi"),
            replacing=candidate_sets_df,
        )
        workspace.release(candidates_df)
        if probes_df.isEmpty():
            return union_all(matched_dfs)
        limit *= _GROWTH_PER_PASS


@dataclass(frozen=True)
class _JaccardFilters:
    """Integer bounds implied by a Jaccard similarity of at least ``top / bottom``."""

    top: int
    bottom: int

    def smallest_partner(self, sizes: np.ndarray) -> np.ndarray:
        return -(-sizes * self.top // self.bottom)

    def largest_partner(
        self, sizes: np.ndarray, position: np.ndarray | int
    ) -> np.ndarray:
        """Return the maximum partner size, given that the first shared token is at ``position``."""
        return (sizes - position) * (self.top + self.bottom) // self.top - sizes

    def prefix_sizes(self, sizes: np.ndarray) -> np.ndarray:
        return sizes - self.smallest_partner(sizes) + 1

    def prefix_tokens(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return the low 32 bits of each prefix token, used as the candidate join key."""
        tokens, sizes = _token_view(batch["tokens"])
        indices = arrays.concat_ranges(
            arrays.sizes_to_offsets(sizes)[:-1], self.prefix_sizes(sizes)
        )
        return tokens[indices].astype(np.uint32)

    def max_differences(self, total_sizes: np.ndarray) -> np.ndarray:
        """Return the maximum size of the symmetric difference of two matching sets."""
        return total_sizes * (self.bottom - self.top) // (self.bottom + self.top)

    def allows(self, differences: np.ndarray, total_sizes: np.ndarray) -> np.ndarray:
        return differences <= self.max_differences(total_sizes)


@dataclass(frozen=True)
class _CandidateSearch:
    """Candidate search over an inverted index with one *entry* per prefix token, sharded by token.

    Hot tokens are salted into several buckets (``hot_pieces``) to reduce skew. A set probes only
    its own bucket in the first pass, and all buckets in later passes.
    """

    filters: _JaccardFilters
    shards: int
    hot_tokens: np.ndarray
    hot_pieces: np.ndarray

    def run(
        self, probes_df: DataFrame, previous_df: DataFrame | None, limit: int
    ) -> DataFrame:
        """Run one pass, returning up to ``limit`` partners per token of each probe.

        ``more`` flags probes that may have further candidates. Rows with a non-null ``shard`` hold
        the packed unchecked entries. Probes search the unchecked entries in ``previous_df``, or
        each other in the first pass.
        """
        router = parcels.ShardRouter(self.shards * _CLASSES)
        is_first_pass = previous_df is None

        def emit_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in parcels.rebatch(batches, _POSTING_BYTES):
                for size_class, entries in self._entries(
                    batch, all_pieces=not is_first_pass
                ):
                    shard_ids = (
                        entries["token"] % self.shards + size_class * self.shards
                    )
                    yield from router.pack(entries, shard_ids).to_batches()

        def search_shard(shard_table: pa.Table) -> pa.Table:
            shard_id = shard_table["shard"][0].as_py()
            entries = parcels.unpack(shard_table, _entry_dtype(shard_id // self.shards))
            candidates, unchecked = _Postings(entries, self.filters).candidates(limit)
            tables = [candidates, parcels.pack_for_shard(shard_id, unchecked)]
            return pa.concat_tables(tables, promote_options="default")

        routed_df = router.delivered(probes_df.mapInArrow(emit_entries, parcels.SCHEMA))
        if not is_first_pass:
            routed_df = routed_df.union(
                previous_df.filter(F.isnotnull("shard")).select(routed_df.columns)
            )
        schema = f"{_CANDIDATE_SCHEMA}, {parcels.SCHEMA}"
        return parcels.by_shard(routed_df, self.shards).applyInArrow(
            search_shard, schema
        )

    def _entries(
        self, batch: pa.RecordBatch, all_pieces: bool
    ) -> Iterator[tuple[int, np.ndarray]]:
        _, sizes = _token_view(batch["tokens"])
        documents, places = (batch[name].to_numpy() for name in KEY_COLUMNS)
        prefix_sizes = self.filters.prefix_sizes(sizes)
        row_idx = arrays.parent_indices(prefix_sizes)
        tokens = self.filters.prefix_tokens(batch)
        positions = arrays.concat_ranges(0, prefix_sizes)

        bucket_counts = arrays.lookup_sorted(
            tokens, self.hot_tokens, self.hot_pieces, 1
        )
        fanout = bucket_counts if all_pieces else np.ones_like(bucket_counts)
        entry_idx = arrays.parent_indices(fanout)
        row_idx = row_idx[entry_idx]
        bucket_counts = bucket_counts[entry_idx]
        salts = (
            _hash_keys(documents, places)[row_idx] + arrays.concat_ranges(0, fanout)
        ) % bucket_counts
        tokens = tokens[entry_idx] + (salts * 0x9E3779B1).astype(np.uint32)
        max_partner_sizes = self.filters.largest_partner(
            sizes[row_idx], positions[entry_idx]
        )
        is_partial = fanout[entry_idx] < bucket_counts

        min_class = _CLASS_LIMITS.searchsorted(sizes)[row_idx]
        max_class = np.maximum(_CLASS_LIMITS.searchsorted(max_partner_sizes), min_class)
        for size_class in range(_CLASSES):
            selected_idx = np.flatnonzero(
                (min_class <= size_class) & (size_class <= max_class)
            )
            run_starts, counts = arrays.find_runs(row_idx[selected_idx])
            set_idx = row_idx[selected_idx[run_starts]]
            set_records = parcels.to_record_array(
                _entry_dtype(size_class),
                size=sizes[set_idx],
                document=documents[set_idx],
                place=places[set_idx],
                probe=True,
                bitmap=_build_bitmaps(batch["tokens"].take(set_idx), 1 << size_class),
            )
            entries = set_records.take(arrays.parent_indices(counts))
            entries["token"], entries["reach"] = (
                tokens[selected_idx],
                max_partner_sizes[selected_idx],
            )
            entries["partial"] = is_partial[selected_idx]
            yield size_class, entries


class _Postings:
    """One shard's entries, sorted by token and size so that the length filter is a range scan."""

    def __init__(self, entries: np.ndarray, filters: _JaccardFilters):
        # Break size ties consistently across tokens, so a set's tokens select the same partners.
        order = arrays.stable_argsort(_hash_keys(entries["document"], entries["place"]))
        for field in ("size", "token"):
            order = order[arrays.stable_argsort(entries[field][order])]
        self.entries = entries.take(order)
        self.filters = filters
        self.sizes, self.reach = (
            self.entries[name].astype(np.int64) for name in ("size", "reach")
        )
        self.bitmaps = np.ascontiguousarray(self.entries["bitmap"].T)
        self.max_distance = filters.max_differences(self.sizes + self.reach)

    def candidates(self, limit: int) -> tuple[pa.Table, np.ndarray]:
        """Return each probe's ``limit`` closest candidates and the entries still to be checked.

        A probe whose search is incomplete emits at least one row. Unchecked entries are the rest
        of its range, candidates beyond the limit, and entries in a salt bucket that probes from
        other buckets have not searched.
        """
        probes, partners, distances, cursor, end = self._scan(max(limit, _MIN_CHOICE))
        order = np.lexsort((distances, probes))
        _, counts = arrays.find_runs(probes[order])
        is_selected = arrays.concat_ranges(0, counts) < limit
        is_truncated = self.entries["probe"] & (cursor < end)
        has_more = is_truncated | self.entries["partial"]
        is_unchecked = (
            _coverage_mask(cursor[is_truncated], end[is_truncated], len(has_more))
            | self.entries["partial"]
        )
        has_more[probes[order[~is_selected]]] = is_unchecked[
            partners[order[~is_selected]]
        ] = True
        probes, partners = probes[order[is_selected]], partners[order[is_selected]]
        unchecked = self.entries[is_unchecked]
        unchecked["probe"] = unchecked["partial"] = False

        needs_placeholder = has_more.copy()
        needs_placeholder[probes] = False
        unpaired_idx = np.flatnonzero(needs_placeholder)
        is_unpaired = np.arange(len(probes) + len(unpaired_idx)) >= len(probes)
        probes, partners = np.append(probes, unpaired_idx), np.append(
            partners, unpaired_idx
        )
        probe_keys = [self.entries[name][probes] for name in KEY_COLUMNS]
        partner_keys = [
            pa.array(self.entries[name][partners], mask=is_unpaired)
            for name in KEY_COLUMNS
        ]
        return (
            pa.table(
                [*probe_keys, *partner_keys, has_more[probes]],
                [*KEY_COLUMNS, *_PARTNER_KEY_COLUMNS, "more"],
            ),
            unchecked,
        )

    def _scan(self, min_candidates: int) -> tuple[np.ndarray, ...]:
        """Scan each probe's range in doubling steps, stopping once it has ``min_candidates``.

        Returns the pairs, their distances, and the start and end of each unscanned range.
        """
        tokens = self.entries["token"].astype(np.int64) << 31
        keys = tokens | self.sizes
        cursor = keys.searchsorted(tokens | self.filters.smallest_partner(self.sizes))
        end = keys.searchsorted(tokens | self.reach, "right")
        counts = np.zeros(len(keys), np.int64)
        results = [(counts[:0],) * 3]
        active = np.flatnonzero(self.entries["probe"] & (cursor < end))
        step = 32
        while len(active):
            widths = np.minimum(end[active] - cursor[active], step)
            for chunk in arrays.chunk_slices(widths, 1 << 16):
                results.append(
                    self._pass(active[chunk], cursor[active[chunk]], widths[chunk])
                )
                np.add.at(counts, results[-1][0], 1)
            cursor[active] += widths
            active = active[
                (cursor[active] < end[active]) & (counts[active] < min_candidates)
            ]
            step *= 2
        return *map(np.concatenate, zip(*results)), cursor, end

    def _pass(
        self, probes: np.ndarray, starts: np.ndarray, widths: np.ndarray
    ) -> list[np.ndarray]:
        """Find the earlier partners in these ranges that pass the bitmap and positional filters."""
        partners = arrays.concat_ranges(starts, widths)
        distances = np.zeros(len(partners), np.int16)
        for word in self.bitmaps:
            distances += np.bitwise_count(
                np.repeat(word[probes], widths) ^ word.take(partners)
            )
        # Prune early: nearly all pairs exceed even the bound for the largest allowed partner.
        near_idx = np.flatnonzero(
            distances <= np.repeat(self.max_distance[probes], widths)
        )
        probes = probes[
            arrays.sizes_to_offsets(widths).searchsorted(near_idx, "right") - 1
        ]
        partners, distances = partners[near_idx], distances[near_idx].astype(np.int64)
        passes_bitmap = self.filters.allows(
            distances, self.sizes[probes] + self.sizes[partners]
        )
        passes_position = self.sizes[probes] <= self.reach[partners]
        valid_idx = np.flatnonzero(
            passes_bitmap & passes_position & (probes != partners)
        )
        pairs = np.stack([probes[valid_idx], partners[valid_idx]])
        documents, places = (self.entries[name][pairs] for name in KEY_COLUMNS)
        valid_idx = valid_idx[
            np.where(np.equal(*documents), np.greater(*places), np.greater(*documents))
        ]
        return [values[valid_idx] for values in (probes, partners, distances)]


def _plan_shards(
    prefixes_df: DataFrame, shard_entries: int
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the shard count, the hot tokens, and the number of salt buckets per hot token.

    A hot token exceeds one shard's share of the entries, so there are fewer hot tokens than shards.
    """
    total_entries = (
        prefixes_df.agg(F.sum(F.octet_length("prefix"))).first()[0] or 0
    ) // _TOKEN_BYTES
    num_shards = compute_partition_count(
        prefixes_df.sparkSession, total_entries, shard_entries
    )

    def count_frequent_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = np.sort(_token_view(batch["prefix"])[0].astype(np.uint32)).astype(
                np.int64
            )
            run_starts, counts = arrays.find_runs(tokens)
            is_frequent = counts > max(len(tokens) / (4 * num_shards), 1)
            yield pa.record_batch(
                {"token": tokens[run_starts[is_frequent]], "n": counts[is_frequent]}
            )

    grouped_counts = prefixes_df.mapInArrow(
        count_frequent_tokens, "token long, n long"
    ).groupBy("token")
    bucket_counts_df = grouped_counts.agg(
        F.ceil(F.sum("n") * num_shards / max(total_entries, 1)).alias("pieces")
    )
    hot_tokens = bucket_counts_df.filter(F.col("pieces") > 1).toArrow().sort_by("token")
    return (
        num_shards,
        hot_tokens["token"].to_numpy().astype(np.uint32),
        hot_tokens["pieces"].to_numpy(),
    )


def _verify_candidates(
    candidates_df: DataFrame, sets_df: DataFrame, filters: _JaccardFilters
) -> DataFrame:
    """Return the keys of sets that match at least one candidate by exact Jaccard similarity."""

    def meets_threshold(left: pa.Array, right: pa.Array) -> pa.Array:
        concatenated = pc.binary_join_element_wise(
            left, right, pa.scalar(b"", left.type)
        )
        results = []
        for chunk in text_chunk_slices(concatenated):
            tokens, sizes = _unpack_tokens(concatenated[chunk])
            keys = np.sort(arrays.parent_indices(sizes) << TOKEN_BITS | tokens)
            duplicate_keys = keys[1:][keys[1:] == keys[:-1]]
            intersection_sizes = np.bincount(
                duplicate_keys >> TOKEN_BITS, minlength=len(sizes)
            )
            results.append(filters.allows(sizes - 2 * intersection_sizes, sizes))
        return pa.array(np.concatenate(results))

    pairs_df = candidates_df.dropna(subset=_PARTNER_KEY_COLUMNS).select(
        *KEY_COLUMNS, *_PARTNER_KEY_COLUMNS
    )
    partners_df = sets_df.select(*KEY_COLUMNS, "tokens").toDF(
        *_PARTNER_KEY_COLUMNS, "partner_tokens"
    )
    return (
        balanced_join(pairs_df, partners_df, _PARTNER_KEY_COLUMNS)
        .join(sets_df, KEY_COLUMNS)
        .filter(
            F.arrow_udf(meets_threshold, "boolean").asNondeterministic()(
                "tokens", "partner_tokens"
            )
        )
        .select(KEY_COLUMNS)
        .distinct()
    )


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by at least one range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:-1]) > 0


def _entry_dtype(size_class: int) -> np.dtype:
    numeric_fields = [
        ("token", "u4"),
        ("size", "u4"),
        ("reach", "u4"),
        *((name, "i8") for name in KEY_COLUMNS),
    ]
    flag_fields = [("probe", "?"), ("partial", "?")]
    return np.dtype(
        [*numeric_fields, *flag_fields, ("bitmap", "u8", (1 << size_class,))]
    )


def _token_view(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return an unmasked uint64 view with tokens in the low ``TOKEN_BITS``, and the set sizes."""
    data, lengths = arrays.from_binary(packed)
    return arrays.uint64_windows(data)[:-1:_TOKEN_BYTES], lengths // _TOKEN_BYTES


def _unpack_tokens(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    tokens, sizes = _token_view(packed)
    return (tokens & (1 << TOKEN_BITS) - 1).view(np.int64), sizes


def _build_bitmaps(packed: pa.Array, num_words: int) -> np.ndarray:
    """Build an XOR bitmap per set, in which each token flips one bit.

    The Hamming distance of two bitmaps is a lower bound on the sets' symmetric difference size.
    """
    tokens, sizes = _token_view(packed)
    num_bits = 64 * num_words
    flip_counts = np.zeros(len(sizes) * num_bits, np.uint8)
    bit_idx = (tokens >> 32).view(np.int64) & num_bits - 1
    np.add.at(
        flip_counts,
        np.repeat(np.arange(len(sizes)) * num_bits, sizes) + bit_idx,
        np.uint8(1),
    )
    return np.packbits(flip_counts & 1).view(np.uint64).reshape(-1, num_words)


def _hash_keys(documents: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Return a deterministic 32-bit hash of each set's key."""
    return (
        arrays.mix64(arrays.mix64(documents) + places.astype(np.uint64)) >> 32
    ).view(np.int64)
