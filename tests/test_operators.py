"""Skew-safe operators match their naive equivalents and distribute hot keys across partitions."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from playmart.operators import bags, fuzzy, intervals, ranking
from playmart.operators.cooccurrence import most_similar_items
from playmart.operators.joins import balanced_join, bloom_semi_join
from tests.builders import make_df
from tests.compare import assert_same_rows, collect_rows


@pytest.fixture
def many_tasks(configure, no_broadcast):
    """Force 32 shuffle partitions regardless of data size so partition skew can be measured."""
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


def max_partition_fraction(df) -> float:
    sizes = Counter(row[0] for row in df.select(F.spark_partition_id(), "*").collect())
    return max(sizes.values()) / sum(sizes.values())


def make_skewed_df(spark):
    """Build a DataFrame where a third of the rows are duplicates of key 0 and a third are null."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id") % 500)
    return spark.range(0, 9000, 1, 32).select(key.alias("key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_balanced_join_matches_plain_join_and_reduces_skew(spark, many_tasks, how):
    df = make_skewed_df(spark)
    lookup_df = spark.range(800).select(
        (F.col("id") % 400).cast("int").alias("key"), "id"
    )
    balanced_df = balanced_join(df, lookup_df, "key", how)
    plain_df = df.join(lookup_df, "key", how)
    assert_same_rows(balanced_df, plain_df)
    assert max_partition_fraction(balanced_df) < max_partition_fraction(plain_df) / 2.5


def test_balanced_join_distributes_hot_keys_from_single_input_partition(
    spark, many_tasks
):
    df = spark.range(0, 3000, 1, 1).withColumn("key", F.col("id") % 2)
    assert (
        max_partition_fraction(balanced_join(df, spark.range(2).toDF("key"), "key"))
        < 0.1
    )


def test_balanced_inner_join_reduces_lookup_side_skew(spark, many_tasks):
    df = spark.range(500).toDF("key")
    lookup_df = make_skewed_df(spark)
    balanced_df = balanced_join(df, lookup_df, "key", many_to_many=True)
    plain_df = df.join(lookup_df, "key")
    assert_same_rows(balanced_df, plain_df)
    assert max_partition_fraction(balanced_df) < max_partition_fraction(plain_df) / 2.5


def test_balanced_join_detects_hot_keys_by_output_row_count(spark, many_tasks):
    key = F.when(F.col("id") < 70, 0).otherwise(F.col("id"))
    df = spark.range(10_000).withColumn("key", key)
    pairs_df = balanced_join(df, df.toDF("other", "key"), "key", many_to_many=True)
    assert pairs_df.distinct().count() == pairs_df.count() == 70 * 70 + 9930
    assert max_partition_fraction(pairs_df) < 0.1


def test_global_row_number_is_consecutive_across_range_partitions(spark, many_tasks):
    values = random.Random(2).sample(range(10_000), 700)
    df = make_df(spark, [(value,) for value in values], "value int")
    expected = [
        (value, n) for n, value in enumerate(sorted(values, reverse=True), start=1)
    ]
    assert_same_rows(
        ranking.with_global_row_number(df, [F.desc("value")], "n"), expected
    )


def test_replicate_rows_distributes_large_counts_across_partitions(spark, many_tasks):
    counts = {"none": 0, "one": 1, "block": 10, "more": 11, None: 3005}
    df = make_df(spark, counts.items(), "name string, n int")
    copies_df = ranking.replicate_rows(df, "n", "copy", block=10)
    assert_same_rows(
        copies_df, [(name, i + 1) for name, n in counts.items() for i in range(n)]
    )
    assert max_partition_fraction(copies_df) < 0.1


def test_multiset_differences_count_duplicates_and_are_null_safe(spark):
    expected_df = make_df(
        spark, [(None,), (None,), (None,), ("a",), ("b",)], "x string"
    )
    actual_df = make_df(spark, [(None,), ("a",), ("a",), ("c",)], "x string")
    assert_same_rows(
        bags.missing_rows(expected_df, actual_df), [(None,), (None,), ("b",)]
    )
    assert_same_rows(bags.anti_join_rows(expected_df, actual_df), [("b",)])


def test_merge_runs_splits_only_when_gap_exceeds_threshold(spark):
    timestamps = [-11, 0, 0, 10, 20, 31, 32, 100]
    df = make_df(
        spark, [("a", ts) for ts in timestamps] + [("b", 25)], "key string, ts bigint"
    )
    runs_df = intervals.merge_runs(
        intervals.aggregate_bucket_intervals(df, "key", "ts", 10), "key", 10
    )
    expected = [(-11, -11, 1), (0, 20, 4), (31, 32, 2), (100, 100, 1)]
    assert_same_rows(runs_df, [("a", *run) for run in expected] + [("b", 25, 25, 1)])


def edit_distance(a: str, b: str) -> int:
    if not a or not b:
        return len(a) + len(b)
    substitution_cost = edit_distance(a[1:], b[1:]) + (a[0] != b[0])
    return min(
        substitution_cost, edit_distance(a[1:], b) + 1, edit_distance(a, b[1:]) + 1
    )


def test_join_within_one_edit_finds_all_pairs(spark):
    words = [
        "".join(word)
        for size in range(4)
        for word in product("aé\U0001f3b5", repeat=size)
    ]
    words_df = make_df(spark, [(word,) for word in words], "text string")
    expected = [(a, b, edit_distance(a, b)) for a in words for b in words]
    assert_same_rows(
        fuzzy.join_within_one_edit(words_df, words_df.toDF("other")),
        [row for row in expected if row[2] <= 1],
    )


def test_join_within_tolerance_finds_all_pairs(spark):
    values = [step / 4 for step in range(-20, 20)] + [
        1.9999999999999998,
        1e300,
        float("inf"),
    ]
    df = make_df(spark, [("k", value) for value in values], "key string, a double")
    matched_df = fuzzy.join_within_tolerance(
        df, df.toDF("key", "b"), ["key"], ("a", "b"), 2.0
    )
    expected = [
        ("k", a, b, abs(a - b)) for a in values for b in values if abs(a - b) <= 2
    ]
    assert_same_rows(matched_df, expected)


@pytest.mark.parametrize("small_group", [0, 6, 1000])
def test_most_similar_items_is_exact_for_any_group_size_threshold(spark, small_group):
    rng = random.Random(3)
    groups = [rng.sample(range(25), rng.randint(1, 9)) for _ in range(30)]
    groups += [range(60), range(5, 55), rng.sample(range(60), 30)]
    members = [(group, item) for group, items in enumerate(groups) for item in items]
    groups_by_item = {
        item: {group for group, member in members if member == item}
        for item in range(60)
    }
    expected = []
    for item, item_groups in groups_by_item.items():
        neighbors = sorted(
            (
                -len(item_groups & other_groups) / len(item_groups | other_groups),
                -len(item_groups & other_groups),
                other,
            )
            for other, other_groups in groups_by_item.items()
            if other != item and len(item_groups & other_groups) >= 2
        )
        expected += [
            (item, rank, other, -neg_overlap, -neg_similarity)
            for rank, (neg_similarity, neg_overlap, other) in enumerate(
                neighbors[:3], start=1
            )
        ]
    df = make_df(spark, members + members[:20], "group int, item int")
    assert_same_rows(most_similar_items(df, 3, small_group), expected)


def test_bloom_semi_join_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(-50_000, 50_000)
    matched_keys = {
        key
        for (key,) in collect_rows(
            bloom_semi_join(df, df.filter("id % 10 = 0"), ["id"])
        )
    }
    assert (
        matched_keys >= set(range(-50_000, 50_000, 10)) and len(matched_keys) < 10_200
    )
