"""Test word and shingle hashes against plain string splitting."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from playmart.llm import words
from tests.llm.corpus import words_of

TEXTS = st.lists(
    st.none() | st.text("aAbéÉ日 \n\x00", max_size=60), min_size=1, max_size=8
)


def assert_one_to_one(hashes: np.ndarray, values: list) -> None:
    assert len(hashes) == len(values)
    assert (
        len(set(zip(hashes.tolist(), values)))
        == len(set(values))
        == len(set(hashes.tolist()))
    )


@settings(deadline=None, database=None)
@given(TEXTS)
def test_words_map_one_to_one_to_hashes(texts):
    hashes, counts = words.word_hashes(
        pa.array(["sliced off", *texts], pa.string())[1:]
    )
    assert counts.tolist() == [len(words_of(text)) for text in texts]
    assert_one_to_one(hashes, [word for text in texts for word in words_of(text)])


@settings(deadline=None, database=None)
@given(TEXTS)
def test_shingles_do_not_cross_text_boundaries(texts):
    expected = [
        tuple(tokens[start : start + 3])
        for tokens in map(words_of, texts)
        for start in range(max(len(tokens) - 2, 1) if tokens else 0)
    ]
    assert_one_to_one(
        words.shingle_hashes(pa.array(texts, pa.string()), 3)[0], expected
    )


def test_chunks_cover_each_row_once_including_oversized_rows():
    texts = pa.array(["a" * 50, None, "b" * 500, "", "c" * 50])
    bounds = [
        (chunk.start, chunk.stop) for chunk in words.text_chunk_slices(texts, 100)
    ]
    assert bounds == [(0, 2), (2, 3), (3, 5)]
