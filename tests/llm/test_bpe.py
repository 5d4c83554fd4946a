"""Test that BPE encoding matches tiktoken and round-trips losslessly."""

import hashlib
import struct

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from playmart.llm.bpe import SPLIT_PATTERN, Vocabulary, decode, encode, round_trip
from playmart.llm.queries import bpe_round_trip
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    stored_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


def expected_ids(vocabulary: Vocabulary, texts: list[str | None]) -> list[list[int]]:
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    encoding = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return [encoding.encode_ordinary(text or "") for text in texts]


def test_corpus_token_ids_match_tiktoken(spark, small_data, vocabulary):
    doc_ids, texts = zip(*stored_rows(small_data, "doc_id", "text"))
    expected = [
        (
            doc_id,
            len(tokens),
            hashlib.sha256(struct.pack(f"<{len(tokens)}I", *tokens)).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, text, tokens in zip(doc_ids, texts, expected_ids(vocabulary, texts))
    ]
    assert sorted(map(tuple, bpe_round_trip(spark, small_data).collect())) == sorted(
        expected
    )


def test_encodes_unicode_whitespace_and_long_runs(vocabulary):
    texts = [
        f"a{chr(codepoint)} {chr(codepoint) * 2}1 's" for codepoint in range(0x3100)
    ]
    texts += [
        "a" * 5001,
        " " * 999 + "x",
        "ab" * 2000 + "a",
        "<|endoftext|>",
        "=" * 777,
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == expected_ids(
        vocabulary, texts
    )


def test_encodes_words_across_index_chunk_boundaries(vocabulary):
    texts = [
        "",
        generate_text(0, 40_000, 10**9),
        None,
        generate_text(1, 40_000, 10**9),
        "",
        generate_text(0, 9, 10**9),
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == expected_ids(
        vocabulary, texts
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25),
    st.lists(st.text("aab ", max_size=40), min_size=1, max_size=5),
)
def test_matches_tiktoken_for_arbitrary_merge_ranks(tokens, texts):
    ranked_tokens = [*(bytes([byte]) for byte in range(256)), *map(str.encode, tokens)]
    small_vocab = Vocabulary.of(
        {token: rank for rank, token in enumerate(ranked_tokens)}
    )
    assert small_vocab.encode(pa.array(texts)).to_pylist() == expected_ids(
        small_vocab, texts
    )


def test_handles_edge_case_rows(spark, vocabulary):
    texts = EDGE_CASE_TEXTS * 2
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts]), "token_ids", "decoded"
    )
    rows = decode(encode(docs_df, vocabulary), vocabulary).collect()
    assert [row.token_ids for row in rows] == expected_ids(vocabulary, texts)
    assert [row.decoded for row in rows] == [(text or "").encode() for text in texts]
    assert round_trip(docs_df, vocabulary).collect() == rows
    assert encode(docs_df.limit(0), vocabulary).count() == 0


def test_unknown_ids_decode_to_null(spark, vocabulary):
    rows = [(None,), ([],), ([-1],), ([10**6, 5],), ([None],)]
    decoded = decode(
        spark.createDataFrame(rows, "token_ids array<int>"), vocabulary
    ).collect()
    assert [row.decoded for row in decoded] == [b"", b"", None, None, None]
