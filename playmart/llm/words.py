"""Compute 64-bit hashes of the words and word shingles in a batch of texts.

A word is a lowercased run of characters delimited by ASCII spaces or control characters.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playmart.llm import arrays

SHINGLE_WORDS = 5

# Intermediate arrays are many times larger than the text. This size keeps them in the CPU cache.
CHUNK_BYTES = 256 << 10

_BYTES_PER_ROW = 16
_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def text_chunk_slices(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split texts into row slices of about ``limit`` bytes and at most ``limit / 16`` rows."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return arrays.chunk_slices(sizes + _BYTES_PER_ROW, limit)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word in order, and the word count of each text."""
    lowercased = pc.utf8_lower(texts).cast(pa.string()).fill_null("")
    data, sizes = arrays.from_binary(pc.binary_join_element_wise(lowercased, "", " "))
    boundaries = np.flatnonzero(np.diff(data > _SPACE, prepend=False))
    starts = boundaries[::2].copy()
    counts = np.diff(starts.searchsorted(arrays.sizes_to_offsets(sizes)))
    return _span_hashes(data, starts, boundaries[1::2] - starts), counts


def shingle_hashes(
    texts: pa.Array, width: int = SHINGLE_WORDS
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every ``width``-word shingle in order, and each text's shingle count.

    A text with fewer than ``width`` words yields one shingle, and a text with no words yields none.
    """
    words, word_counts = word_hashes(texts)
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - width + 1, 1), 0
    )
    offsets = arrays.sizes_to_offsets(np.maximum(word_counts, width))
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[arrays.concat_ranges(offsets[:-1], word_counts)] = words
    rolling_hashes = np.zeros(offsets[-1], np.uint64)
    for shift in range(width):
        rolling_hashes *= arrays.GOLDEN_GAMMA
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]
    return (
        arrays.mix64(
            rolling_hashes[arrays.concat_ranges(offsets[:-1], shingle_counts)]
        ),
        shingle_counts,
    )


def deduplicate_hashes(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate the hashes within each text."""
    hashes = hashes.copy()
    offsets = arrays.sizes_to_offsets(counts)
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        hashes[start:stop].sort()
    run_starts, _ = arrays.find_runs(hashes, arrays.parent_indices(counts))
    return hashes[run_starts], np.diff(run_starts.searchsorted(offsets))


def _span_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash spans in eight-byte blocks. Most words fit in the first block."""
    blocks = arrays.uint64_windows(data)
    hashes = arrays.mix64(blocks[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip"))
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) >> 3
    offsets = arrays.concat_ranges(1, tail_counts) << 3
    span_ids = np.repeat(long_spans, tail_counts)
    tail_blocks = blocks[starts[span_ids] + offsets] & _LOW_BYTE_MASKS.take(
        lengths[span_ids] - offsets, mode="clip"
    )
    tail_blocks += offsets.view(np.uint64) * arrays.GOLDEN_GAMMA
    hashes[long_spans] += arrays.row_sums(arrays.mix64(tail_blocks), tail_counts)
    return hashes
