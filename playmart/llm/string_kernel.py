"""Gap-weighted subsequence kernel for sentences, with a Nystroem approximation.

Word similarity is based on shared three-letter subsequences, with a decay penalty per skipped
letter (Lodhi et al., "Text Classification using String Kernels", 2002). This makes it robust to
inserted characters. The word kernel is normalized and squared, and the kernel of two sentences
is its sum over all pairs of their distinct words.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playmart.llm import arrays

DECAY = 0.6
MAX_SKIPPED = 2

# Longer sentences are split into chunks of at most this many words.
MAX_SENTENCE_WORDS = 24

# Minimum run of single letters that is also treated as one spelled-out word.
_SPELLED_LETTERS = 4

# The word index, subsequence hash slot and skip count are packed into 32 bits.
_WORDS_PER_BATCH = 1 << 11
_SLOT_BITS = 19
_SKIP_BITS = 2


@dataclass(frozen=True)
class Sentences:
    """Texts tokenized into sentences of lowercase words, with non-letter characters removed."""

    vocabulary: pa.StringArray
    words: np.ndarray
    sizes: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Sentences":
        lines = pc.split_pattern(texts.cast(pa.string()).fill_null(""), "\n")
        tokens = pc.utf8_split_whitespace(lines.flatten())
        encoded_tokens = tokens.flatten().dictionary_encode()
        token_ids = encoded_tokens.indices.to_numpy()
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(encoded_tokens.dictionary), r"\PL+", ""
        )
        normalized = normalized.dictionary_encode()
        line_starts = tokens.offsets.to_numpy()
        is_start = np.zeros(len(token_ids) + 1, bool)
        is_start[line_starts] = True
        vocabulary, word_ids = _merge_spelled_out_words(
            normalized.dictionary, normalized.indices.to_numpy()[token_ids], line_starts
        )

        ends_sentence = pc.match_substring_regex(encoded_tokens.dictionary, r"[.!?]$")
        is_start[1:] |= ends_sentence.to_numpy(zero_copy_only=False)[token_ids]
        starts = np.flatnonzero(is_start)
        chunk_counts = -(-np.diff(starts) // MAX_SENTENCE_WORDS)
        starts = (
            np.repeat(starts[:-1], chunk_counts)
            + arrays.concat_ranges(0, chunk_counts) * MAX_SENTENCE_WORDS
        )
        sentences_per_text = np.diff(
            starts.searchsorted(line_starts[lines.offsets.to_numpy()])
        )
        return cls(
            vocabulary,
            word_ids,
            np.diff(starts, append=len(word_ids)),
            sentences_per_text,
        )

    def distinct_words(self, sentence_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct word IDs of each selected sentence, and the count per sentence."""
        sizes = self.sizes[sentence_idx]
        word_ids = self.words[
            arrays.concat_ranges(
                arrays.sizes_to_offsets(self.sizes)[sentence_idx], sizes
            )
        ]
        keys = np.sort(arrays.parent_indices(sizes) << 32 | word_ids)
        keys = keys[arrays.find_runs(keys)[0]]
        return keys & 0xFFFFFFFF, np.bincount(keys >> 32, minlength=len(sentence_idx))

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word ``values`` over the distinct words of each sentence."""
        sums = np.zeros(len(self.sizes), values.dtype)
        for chunk in arrays.chunk_slices(self.sizes, 1 << 18):
            word_ids, sizes = self.distinct_words(np.arange(chunk.start, chunk.stop))
            sums[chunk] = arrays.row_sums(values[word_ids], sizes)
        return sums


class Landmarks:
    """Nystroem landmarks: one-word sentences that span the kernel feature subspace a model uses."""

    def __init__(self, words: pa.StringArray):
        self.words = words
        word_idx, slots, values = _subsequence_features(words)
        slot_order = arrays.stable_argsort(slots)
        self._owners = word_idx[slot_order]
        self._values = values[slot_order]
        sizes = np.bincount(slots, minlength=1 << _SLOT_BITS)
        self._offsets = arrays.sizes_to_offsets(sizes).astype(np.int32)

    def project(self, words: pa.StringArray, weights: np.ndarray) -> np.ndarray:
        """Multiply the word-by-landmark kernel matrix by a weight vector or matrix."""
        projected = np.zeros((len(words), *weights.shape[1:]), np.float32)
        for start in range(0, len(words), _WORDS_PER_BATCH):
            chunk = slice(start, start + _WORDS_PER_BATCH)
            projected[chunk] = self._kernel(words[chunk]) @ weights
        return projected

    def whitening(self) -> np.ndarray:
        """Return the matrix mapping kernel values to features whose dot products give the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            self._kernel(self.words).astype(np.float64)
        )
        above_tolerance = eigenvalues > 1e-4
        return (
            eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
        ).astype(np.float32)

    def _kernel(self, words: pa.StringArray) -> np.ndarray:
        word_idx, slots, values = _subsequence_features(words)
        starts = self._offsets[slots]
        sizes = self._offsets[slots + 1] - starts
        match_idx = arrays.concat_ranges(starts, sizes)
        flat_idx = (
            np.repeat(word_idx * len(self.words), sizes) + self._owners[match_idx]
        )
        products = np.repeat(values, sizes) * self._values[match_idx]
        cosines = np.bincount(flat_idx, products, len(words) * len(self.words)).astype(
            np.float32
        )
        return np.square(cosines).reshape(len(words), len(self.words))


def _subsequence_features(
    words: pa.StringArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalized hashed subsequence features as COO arrays (word indices, slots, values).

    The start and end markers of a word count as letters.
    """
    if len(words) > _WORDS_PER_BATCH:
        raise ValueError(f"at most {_WORDS_PER_BATCH} landmarks are possible")
    delimited_text = "".join(f"^{word}$" for word in words.to_pylist())
    char_hashes = arrays.mix64(
        np.frombuffer(delimited_text.encode("utf-32-le"), np.uint32)
    )
    position_hashes = [
        (char_hashes >> 20 * position).astype(np.uint32) % (1 << _SLOT_BITS)
        for position in range(3)
    ]
    word_idx = (
        arrays.parent_indices(pc.utf8_length(words).to_numpy() + 2).astype(np.uint32)
        << _SLOT_BITS
    )

    keys = []
    for middle, last in combinations(range(1, 3 + MAX_SKIPPED), 2):
        starts = np.flatnonzero(word_idx[last:] == word_idx[:-last])
        slots = (
            position_hashes[0][starts]
            ^ position_hashes[1][starts + middle]
            ^ position_hashes[2][starts + last]
        )
        keys.append((word_idx[starts] | slots) << _SKIP_BITS | last - 2)
    keys = np.sort(np.concatenate(keys))
    run_starts, counts = arrays.find_runs(keys >> _SKIP_BITS)
    decay = np.float32(DECAY) ** np.arange(1 << _SKIP_BITS, dtype=np.float32)
    values = arrays.row_sums(decay[keys % (1 << _SKIP_BITS)], counts)
    word_idx, slots = np.divmod(
        keys[run_starts].astype(np.int64) >> _SKIP_BITS, 1 << _SLOT_BITS
    )
    return (
        word_idx,
        slots,
        values / np.sqrt(np.bincount(word_idx, values * values))[word_idx],
    )


def _merge_spelled_out_words(
    vocabulary: pa.StringArray, word_ids: np.ndarray, line_starts: np.ndarray
) -> tuple[pa.StringArray, np.ndarray]:
    """Replace the first token in a run of single letters with the word that the run spells."""
    letter_idx = np.flatnonzero((pc.utf8_length(vocabulary).to_numpy() == 1)[word_ids])
    line_numbers = line_starts.searchsorted(letter_idx, "right")
    run_starts, sizes = arrays.find_runs(
        letter_idx - np.arange(len(letter_idx)), line_numbers
    )
    starts = letter_idx[run_starts[sizes >= _SPELLED_LETTERS]]
    sizes = sizes[sizes >= _SPELLED_LETTERS]
    letters = vocabulary.take(word_ids[arrays.concat_ranges(starts, sizes)])
    word_ids[starts] = len(vocabulary) + np.arange(len(starts))
    merged_words = pc.binary_join(arrays.to_lists(letters, sizes), "")
    return pa.concat_arrays([vocabulary, merged_words]), word_ids
