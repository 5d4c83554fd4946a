"""Test scaled MinHash sketches against exact shingle sets."""

import pytest
from pyspark.sql import functions as F

from playmart.llm.fingerprints import (
    format_fingerprint,
    estimate_containment,
    fingerprint,
    merge,
    estimate_jaccard,
    with_fingerprints,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
    words_of,
)


def shingles(text: str) -> set[tuple[str, ...]]:
    words = words_of(text)
    return set(zip(*(words[offset:] for offset in range(5))))


def fingerprint_pairs(spark, pairs: list[tuple], fraction: float):
    pairs_df = spark.createDataFrame(pairs, "a string, b string")
    return pairs_df.select(
        *(fingerprint(name, fraction).alias(name) for name in pairs_df.columns)
    )


@pytest.mark.parametrize(("fraction", "error"), [(1, 1e-12), (0.25, 0.07)])
def test_estimates_approximate_exact_jaccard_and_containment(spark, fraction, error):
    full_text = generate_text(0, 50_000)
    excerpt = " ".join(full_text.split()[-2000:])
    pairs = [
        (excerpt, full_text),
        (replace_random_words(excerpt, 1, 200), full_text),
        (replace_random_words(excerpt, 2, 50), excerpt),
    ]
    pairs.append((generate_text(3, 2000), full_text))
    estimates_df = fingerprint_pairs(spark, pairs, fraction).select(
        estimate_jaccard("a", "b"), estimate_containment("a", "b")
    )
    for row, pair in zip(estimates_df.collect(), pairs):
        left, right = map(shingles, pair)
        expected = (
            len(left & right) / len(left | right),
            len(left & right) / len(left),
        )
        assert tuple(row) == pytest.approx(expected, abs=error)


def test_sketch_keeps_hashes_below_threshold_and_merges_by_union(spark):
    pairs = [
        (generate_text(0, 3000), generate_text(0, 1000) + " " + generate_text(1, 1000))
    ]
    full_sketches = fingerprint_pairs(spark, pairs, 1).first()
    merge_exprs = merge("a", "b"), merge("b", "a"), merge("a", "a")
    original, merged, reverse_merged, self_merged = (
        fingerprint_pairs(spark, pairs, 0.125).select("a", *merge_exprs).first()
    )
    assert merged.hashes == sorted(
        {h for sketch in full_sketches for h in sketch.hashes if h < 2**63 // 8}
    )
    assert (reverse_merged, self_merged) == (merged, original)


def test_empty_sketches_match_only_for_equal_texts(spark):
    pairs = [(None, ""), ("x", "x"), ("x", "y"), ("", generate_text(0, 50))]
    estimates_df = fingerprint_pairs(spark, pairs, 1e-9).select(
        estimate_jaccard("a", "b"), estimate_containment("a", "b")
    )
    assert [tuple(row) for row in estimates_df.collect()] == [
        (1, 1),
        (1, 1),
        (0, 0),
        (0, 0),
    ]


def test_handles_edge_case_rows(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2]), "fingerprint"
    )
    fingerprints = [
        row[0]
        for row in with_fingerprints(docs_df)
        .select(format_fingerprint("fingerprint"))
        .collect()
    ]
    assert fingerprints[:7] == fingerprints[7:]
    assert fingerprints[0] == fingerprints[1] and len(set(fingerprints)) == 6
    assert with_fingerprints(docs_df.filter(F.lit(False))).count() == 0
