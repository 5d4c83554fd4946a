"""Test deep-shallow suffix sorting against ``sorted`` and substring dedup against brute force."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from playmart.llm.queries import substring_dedup
from playmart.llm.substrings import remove_repeated_substrings
from playmart.llm.suffix_sort import Suffixes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    stored_rows,
    with_conflicting_columns,
)


def brute_force_substring_dedup(rows: list[tuple], length: int) -> list[tuple]:
    """Return the document ID, byte length, retained bytes and removed spans for each row."""
    texts = [
        (math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank = {}
    for rank, text in sorted(texts, reverse=True):
        min_rank.update(
            (text[i : i + length], rank) for i in range(len(text) - length + 1)
        )
    results = []
    for (doc_id, _), (rank, text) in zip(rows, texts):
        mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if min_rank[text[i : i + length]] < rank:
                mask[i : i + length] = b"x" * length
        retained = bytes(byte for byte, is_masked in zip(text, mask) if not is_masked)
        spans = [match.span() for match in re.finditer(b"x+", mask)]
        results.append((doc_id, len(text), retained, *spans))
    return results


def removed(docs_df, **options) -> Counter:
    rows = remove_repeated_substrings(docs_df, **options).collect()
    return Counter(
        (*row[:2], bytes(row.kept), *map(tuple, row.removed)) for row in rows
    )


@pytest.mark.parametrize("depth", [8, 17, 50, 64])
@pytest.mark.parametrize(
    "pieces", [[b"a", b"b"], [b"\xff" * 23, b"\x00" * 9, b"\x80"], [b"z"]]
)
def test_suffix_array_is_sorted(depth, pieces):
    data = b"".join(random.Random(depth).choices(pieces, k=1500))
    suffixes = Suffixes(np.frombuffer(data, np.uint8), depth)
    suffix_array = suffixes.sort(np.arange(len(data) - depth + 1))
    assert sorted(suffix_array.tolist()) == list(range(len(suffix_array)))
    windows = [data[offset : offset + depth] for offset in suffix_array]
    assert windows == sorted(windows)
    assert suffixes.equal_runs(suffix_array)[1].tolist() == list(
        Counter(windows).values()
    )


def test_substring_dedup_matches_brute_force(spark, tiny_data):
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, retained, *spans in brute_force_substring_dedup(
            stored_rows(tiny_data, "doc_id", "text"), 50
        )
    ]
    assert sorted(map(tuple, substring_dedup(spark, tiny_data).collect())) == sorted(
        expected
    )


def test_texts_are_shuffled_once(spark, tiny_data):
    result_df = substring_dedup(spark, tiny_data)
    result_df.collect()
    plan, _ = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")
    )
    assert (plan.count("FileScan"), plan.count("- Exchange")) == (1, 5)


@pytest.mark.parametrize(("length", "crowd"), [(50, 4096), (50, 3), (9, 20), (120, 20)])
def test_removes_common_passages_across_shards(spark, length, crowd):
    passage = generate_text(0, 60)
    texts = [
        f"{generate_text(n, 30, 4)} {replace_random_words(passage, n, n % 3)} {generate_text(-n, 9)}"
        for n in range(150)
    ]
    rows = list(zip(random.Random(0).sample(range(-500, 500), len(texts)), texts))
    actual = removed(
        documents(spark, rows), length=length, home_bytes=4000, crowd=crowd
    )
    assert actual == Counter(brute_force_substring_dedup(rows, length))


def test_handles_edge_case_rows(spark):
    text_a = generate_text(1, 20)[:50]
    text_b = generate_text(2, 20)[:50]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        text_a[:25],
        text_a[25:],
        text_a,
        text_b,
        text_a[:49],
        text_a + text_b,
        f"{text_a}-{text_b}",
    ]
    rows = [
        *enumerate([*texts, "é" * 40, "è" + "é" * 40, "a" * 90, "a" * 300, "\x00" * 70])
    ]
    rows += [(90, generate_text(3, 30) * 2)] * 2 + [
        (90, generate_text(3, 40)),
        (None, text_a),
        (2**62, "\x00" * 51),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "shard", "kept")
    assert removed(docs_df) == Counter(brute_force_substring_dedup(rows, 50))
    assert removed(docs_df.limit(0)) == Counter()
    assert removed(documents(spark, [(1, None)])) == Counter([(1, 0, b"")])
