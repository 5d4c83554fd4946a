"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from playmart.llm import set_join
from playmart.llm.lines import remove_repeated_lines
from playmart.llm.queries import line_dedup
from tests.llm.corpus import (
    documents,
    replace_random_words,
    generate_text,
    stored_rows,
    with_conflicting_columns,
    words_of,
)


def brute_force_line_dedup(rows: list[tuple], threshold: str = "0.8") -> list[tuple]:
    """Return each document's id, line count, removed line count and deduplicated text."""
    numerator, denominator = Fraction(threshold).as_integer_ratio()
    seen_token_sets, results = [], []
    for doc_id, text in sorted(rows):
        lines, retained_lines = text.split("\n"), []
        for line in lines:
            tokens = set(words_of(line))
            if not tokens or all(
                len(tokens & seen_tokens) * (numerator + denominator)
                < (len(tokens) + len(seen_tokens)) * numerator
                for seen_tokens in seen_token_sets
            ):
                retained_lines.append(line)
            seen_token_sets.append(tokens)
        results.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(retained_lines),
                "\n".join(retained_lines),
            )
        )
    return results


def run_line_dedup(docs_df, **options) -> list[tuple]:
    result_df = remove_repeated_lines(docs_df, **options).select(
        "doc_id", "n_lines", "n_removed", "text"
    )
    return sorted(map(tuple, result_df.collect()))


def test_query_matches_brute_force(spark, tiny_data):
    expected = brute_force_line_dedup(stored_rows(tiny_data, "doc_id", "text"))
    assert sorted(map(tuple, line_dedup(spark, tiny_data).collect())) == expected


@pytest.mark.parametrize("threshold", ["0.8", "0.5"])
def test_deduplicates_lines_of_varying_length_near_threshold(
    spark, no_broadcast, threshold
):
    rng = random.Random(0)
    lines = [generate_text(seed, rng.randint(1, 14), 18) for seed in range(900)]
    for max_words in (10, 60, 70, 130, 300, 2200):
        for seed in range(40):
            base_text = generate_text(
                max_words, rng.randint(max_words * 3 // 4, max_words), 10**6
            )
            lines.append(
                replace_random_words(
                    base_text, seed + max_words, rng.randint(0, max_words // 5)
                )
            )
    rng.shuffle(lines)
    rows = [(-i, "\n".join(lines[i : i + 7])) for i in range(0, len(lines), 7)]
    actual = run_line_dedup(
        documents(spark, rows), threshold=float(threshold), counter_bits=6
    )
    assert actual == brute_force_line_dedup(rows, threshold)


def test_sharding_hot_token_preserves_all_matches(spark):
    lines = [f"{generate_text(0, 9)} own{i}" for i in range(600)]
    lines += [
        f"{generate_text(0, 8)} two{i // 2} three{i // 2} own{i}x" for i in range(60)
    ]
    rows = list(enumerate(lines))
    assert run_line_dedup(
        documents(spark, rows), shard_entries=100
    ) == brute_force_line_dedup(rows)


def test_finds_match_among_many_false_positive_candidates(spark, monkeypatch):
    # All lines share a prefix, but two lines match only if at most one remaining word differs.
    rng = random.Random(1)
    prefix = generate_text(1, 17, 10**6)
    suffix_words = [f"other{i}" for i in range(12)]
    lines = [" ".join([prefix, *rng.sample(suffix_words, 5)]) for _ in range(500)]
    rows = list(enumerate([*lines, " ".join(suffix_words * 1000)]))
    limits = []
    original_run = set_join._CandidateSearch.run
    monkeypatch.setattr(set_join, "_GROWTH_PER_PASS", 3)
    monkeypatch.setattr(
        set_join._CandidateSearch,
        "run",
        lambda *args: limits.append(args[3]) or original_run(*args),
    )
    assert run_line_dedup(
        documents(spark, rows), threshold=0.9
    ) == brute_force_line_dedup(rows, "0.9")
    assert len(limits) > 1


def test_removes_lines_across_bitmask_boundaries(spark):
    duplicate_indices = {1, 62, 63, 64, 127, *range(128, 192), 199}
    lines = ["line0" if i in duplicate_indices else f"line{i}" for i in range(200)]
    rows = [(1, "\n".join(lines)), (2, "\n".join(f"whole{i}" for i in range(128)))]
    assert run_line_dedup(documents(spark, rows)) == brute_force_line_dedup(rows)


def test_null_id_documents_stay_distinct_on_hash_prefix_collision(spark):
    texts_df = spark.range(200_000).select(
        F.concat("id", F.lit("\nin both")).alias("text")
    )
    by_hash_prefix = texts_df.groupBy(F.shiftright(F.xxhash64("text"), 33))
    colliding_texts = (
        by_hash_prefix.agg(F.collect_list("text").alias("texts"))
        .filter("size(texts) = 2")
        .first()
        .texts
    )
    result_df = remove_repeated_lines(
        documents(spark, [(None, text) for text in colliding_texts])
    )
    assert sorted(row.n_removed for row in result_df.collect()) == [0, 1]


def test_handles_edge_case_rows(spark):
    unique_lines = [f"line{i}" for i in range(20_000)]
    cases = [
        (1, None, None, 0, 0),
        (2, "", "", 1, 0),
        (3, "\n a b c d\n \t\nD c b a A\n", "\n a b c d\n \t\n", 5, 1),
        (4, "a b c d e\r\na b c\r\n", "a b c\r\n", 3, 1),
        (5, "twice", "twice", 1, 0),
        (5, "twice", "twice", 1, 0),
        (5, "other", "other", 1, 0),
        (6, "\n".join(unique_lines * 2), "\n".join(unique_lines), 40_000, 20_000),
        (None, "twice", "", 1, 1),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [case[:2] for case in cases]), "kept", "lines", "n_lines"
    )
    result_df = remove_repeated_lines(docs_df).select(
        "doc_id", "text", "n_lines", "n_removed", "kept"
    )
    assert Counter(map(tuple, result_df.collect())) == Counter(
        (case[0], *case[2:], "mine") for case in cases
    )
    assert run_line_dedup(docs_df.limit(0)) == []
