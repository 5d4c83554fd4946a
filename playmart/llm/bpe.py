"""Byte-level BPE tokenization using corpus-level merge replay.

Instead of encoding words one by one, each task stores the distinct words of its partition as
linked lists of bytes and builds an inverted index from each mergeable token pair to its
positions. It then replays the merges in rank order, applying each at all its positions at once,
and re-indexes only the two adjacent pairs that a merge affects. No shuffle is required.
"""

import base64
import heapq
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm import arrays
from playmart.llm.words import text_chunk_slices

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenization pattern that splits text into words. Merges never cross word boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Bytes of text processed per merge replay.
REPLAY_BYTES = 8 << 20

_NO_MERGE = np.iinfo(np.int32).max
_TOMBSTONE = -1
_POSITIONS_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class Vocabulary:
    """BPE tokens indexed by rank, with the merge rank of every mergeable token pair."""

    tokens: pa.BinaryArray
    byte_ranks: np.ndarray
    pairs: np.ndarray
    pair_ranks: np.ndarray
    pattern: str

    @classmethod
    def load(
        cls, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Load a ``.tiktoken`` rank file; by default the multilingual one in ``TOKENIZER_DIR``."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS)
        )
        lines = (
            line.split() for line in file.read_bytes().splitlines() if line.strip()
        )
        return cls.of(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    @classmethod
    def of(cls, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Build a vocabulary from ranks covering all 256 single bytes. Ranks are the token ids."""
        tokens: list[bytes | None] = [None] * (max(ranks.values()) + 1)
        merges = []
        for token, rank in ranks.items():
            tokens[rank] = token
            for split in range(1, len(token)):
                if token[:split] in ranks and token[split:] in ranks:
                    merges.append(
                        (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
                    )
        pairs, pair_ranks = np.array(sorted(merges), np.int64).reshape(-1, 2).T
        byte_ranks = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        tokens = pa.array(tokens, pa.binary())
        return cls(
            tokens, byte_ranks, pairs.copy(), pair_ranks.astype(np.int32), pattern
        )

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or ``_NO_MERGE`` if it has none."""
        pairs = left.astype(np.int64) << 32 | right
        return arrays.lookup_sorted(pairs, self.pairs, self.pair_ranks, _NO_MERGE)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        chunks = text_chunk_slices(texts, REPLAY_BYTES)
        return pa.concat_arrays(
            [ids for chunk in chunks for ids in self._encode(texts[chunk])]
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to bytes."""
        counts = ids.value_lengths().fill_null(0).to_numpy()
        chunks = arrays.chunk_slices(counts + 1, 1 << 18)
        return pa.concat_arrays(
            [self._decode(ids[chunk], counts[chunk]) for chunk in chunks]
        )

    def _encode(self, texts: pa.Array) -> list[pa.ListArray]:
        words, indexed_chunks = self._distinct_words(texts)
        # The word lists are several times larger than the text, and Arrow would retain that memory.
        pa.default_memory_pool().release_unused()
        ids, sizes = _MergeReplay(self, words).run()
        starts = arrays.sizes_to_offsets(sizes)

        encoded = []
        for word_ids, counts in indexed_chunks:
            token_ids = ids[arrays.concat_ranges(starts[word_ids], sizes[word_ids])]
            encoded.append(
                arrays.to_lists(token_ids, arrays.row_sums(sizes[word_ids], counts))
            )
        return encoded

    def _distinct_words(self, texts: pa.Array) -> tuple[pa.BinaryArray, list[tuple]]:
        """Return the distinct words and, per chunk of texts, a ragged array of word indices."""
        split = regex.compile(self.pattern).findall
        word_lists = [
            pa.array(
                [split(text or "") for text in texts[chunk].to_pylist()],
                pa.list_(pa.binary()),
            )
            for chunk in text_chunk_slices(texts)
        ]
        words = pa.chunked_array([lists.flatten() for lists in word_lists])
        encoded = words.dictionary_encode().combine_chunks()
        counts = [lists.value_lengths().to_numpy() for lists in word_lists]
        word_ids = np.split(
            encoded.indices.to_numpy(), np.cumsum([chunk.sum() for chunk in counts])
        )
        return encoded.dictionary, list(zip(word_ids, counts))

    def _decode(self, ids: pa.ListArray, counts: np.ndarray) -> pa.BinaryArray:
        flat_ids = ids.flatten()
        is_known = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self.tokens))
        )
        tokens = self.tokens.take(pc.if_else(is_known, flat_ids, None))
        return pc.binary_join(arrays.to_lists(tokens, counts), b"")


class _MergeReplay:
    """Words stored as doubly linked lists of tokens, with an inverted index of candidate merges.

    Each position is one byte of a word. The last position is a sentinel that holds no token and
    marks both ends of every word.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.BinaryArray):
        self.vocabulary = vocabulary
        # A word in the vocabulary maps directly to its token, even if merging would split it.
        word_ranks = (
            pc.index_in(words, vocabulary.tokens).fill_null(_TOMBSTONE).to_numpy()
        )
        data, self.sizes = arrays.from_binary(
            pc.if_else(word_ranks != _TOMBSTONE, b" ", words)
        )
        offsets = arrays.sizes_to_offsets(self.sizes)
        self.border = len(data)
        self.token = np.append(vocabulary.byte_ranks[data], np.int32(_TOMBSTONE))
        self.token[offsets[:-1][word_ranks != _TOMBSTONE]] = word_ranks[
            word_ranks != _TOMBSTONE
        ]
        self.word = np.repeat(np.arange(len(words), dtype=np.int32), self.sizes)
        self.before = np.arange(-1, len(data), dtype=np.int32)
        self.after = self.before + 2
        self.before[offsets] = self.after[offsets - 1] = self.border

        self.rank = np.full(len(data) + 1, _NO_MERGE, np.int32)
        self.index: dict[int, list[np.ndarray]] = {}
        self.due: list[int] = []
        for start in range(0, len(data), _POSITIONS_PER_BATCH):
            stop = min(start + _POSITIONS_PER_BATCH, len(data))
            self._register(np.arange(start, stop, dtype=np.int32))

    def run(self) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges and return the flattened token ids and the token count per word."""
        while self.due:
            rank = heapq.heappop(self.due)
            candidates = np.concatenate(self.index.pop(rank))
            positions = np.sort(candidates[self.rank[candidates] == rank])
            if len(positions):
                self._merge(self._ready(positions, rank), rank)
                self._register(positions[self.rank[positions] == rank])
        is_token = self.token[:-1] != _TOMBSTONE
        sizes = np.bincount(self.word[is_token], minlength=len(self.sizes))
        return self.token[:-1][is_token], sizes

    def _register(self, positions: np.ndarray) -> None:
        """Index the pairs that start at these positions. Their older entries become stale."""
        if not len(positions):
            return
        ranks = self.vocabulary.merged(
            self.token[positions], self.token[self.after[positions]]
        )
        self.rank[positions] = ranks
        order = arrays.stable_argsort(ranks)[: np.count_nonzero(ranks != _NO_MERGE)]
        positions, ranks = positions[order], ranks[order]
        starts, sizes = arrays.find_runs(ranks)
        for rank, start, size in zip(
            ranks[starts].tolist(), starts.tolist(), sizes.tolist()
        ):
            if rank not in self.index:
                self.index[rank] = []
                heapq.heappush(self.due, rank)
            self.index[rank].append(positions[start : start + size])

    def _ready(self, positions: np.ndarray, rank: int) -> np.ndarray:
        """Return the positions that sequential BPE (lowest rank, then leftmost) would merge next.

        In a run of overlapping pairs, every other pair is merged. If a merge enables one of
        lower rank, the remaining merges in that word are deferred until it has been applied.
        """
        word_ids = self.word[positions]
        if (word_ids[1:] != word_ids[:-1]).all():
            return positions
        positions = positions[arrays.find_runs(positions)[0]]
        _, run_sizes = arrays.find_runs(
            np.cumsum(self.before[positions] != np.roll(positions, 1))
        )
        positions = positions[arrays.concat_ranges(0, run_sizes) % 2 == 0]

        right_pos = self.after[positions]
        follows_merge = self.before[positions] == np.roll(right_pos, 1)
        left = np.where(follows_merge, rank, self.token[self.before[positions]])
        merged = np.full(len(positions), rank)
        get_rank = self.vocabulary.merged
        preempts = (
            np.minimum(
                get_rank(left, merged),
                get_rank(merged, self.token[self.after[right_pos]]),
            )
            < rank
        )
        prior_preemptions = np.cumsum(preempts) - preempts
        starts, sizes = arrays.find_runs(self.word[positions])
        return positions[
            prior_preemptions == np.repeat(prior_preemptions[starts], sizes)
        ]

    def _merge(self, positions: np.ndarray, rank: int) -> None:
        right_pos = self.after[positions]
        next_pos = self.after[right_pos]
        self.token[positions], self.token[right_pos] = rank, _TOMBSTONE
        self.rank[right_pos] = _NO_MERGE
        self.after[positions], self.before[next_pos] = next_pos, positions
        self._register(np.concatenate([positions, self.before[positions]]))


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize the full ``text`` into a ``token_ids`` column, matching tiktoken's output.

    No special tokens are used. Null or empty text yields an empty list. Rows are encoded
    independently, and an existing ``token_ids`` column is replaced.
    """
    # Mark the UDF nondeterministic so the optimizer doesn't rerun it for every use of the column.
    encode_udf = F.arrow_udf(
        lambda texts: vocabulary.encode(texts), "array<int>"
    ).asNondeterministic()
    return docs.withColumn("token_ids", encode_udf(F.col("text").cast("string")))


def decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, replacing any existing one.

    A null or empty list yields empty bytes. A list containing a null or unknown id yields null.
    """
    decode_udf = F.arrow_udf(lambda ids: vocabulary.decode(ids), "binary")
    return docs.withColumn("decoded", decode_udf("token_ids"))


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in a single UDF, using one Python worker per task instead of two."""

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = vocabulary.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, vocabulary.decode(ids)], ["token_ids", "decoded"]
        )

    result = F.arrow_udf(encode_and_decode, "token_ids array<int>, decoded binary")(
        F.col("text").cast("string")
    )
    return docs.withColumns({name: result[name] for name in ("token_ids", "decoded")})
