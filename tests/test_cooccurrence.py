"""Test shuffle volume and edge-case handling in the item similarity search."""

import pytest

from playmart.operators.cooccurrence import most_similar_items
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.counters import ExecutionMetrics, counted_work

NUM_ITEMS = 200
NUM_PAIRS = NUM_ITEMS * (NUM_ITEMS - 1) // 2


def measure_work_on_two_full_groups(spark, item_expr: str) -> ExecutionMetrics:
    numbers_df = spark.range(2 * NUM_ITEMS).selectExpr(
        f"id div {NUM_ITEMS} AS group", f"id % {NUM_ITEMS} AS n"
    )
    with counted_work(spark) as metrics:
        similar_df = most_similar_items(
            numbers_df.selectExpr("group", f"{item_expr} AS item"), size=1
        )
        assert len(similar_df.collect()) == NUM_ITEMS
    return metrics


def test_pair_shuffles_are_bounded_and_exclude_item_names(spark, no_broadcast):
    short_name_metrics = measure_work_on_two_full_groups(spark, "string(n)")
    long_name_metrics = measure_work_on_two_full_groups(spark, "sha2(string(n), 512)")
    # Each pair is shuffled once for counting, once per item, and in both directions for ranking.
    assert NUM_PAIRS < short_name_metrics.rows_shuffled < 6 * NUM_PAIRS
    assert long_name_metrics.bytes_shuffled < 1.5 * short_name_metrics.bytes_shuffled


@pytest.mark.parametrize("small_group", [3, 100])
def test_breaks_ties_by_code_point_with_null_empty_and_duplicate_members(
    spark, no_broadcast, small_group
):
    # Synthetic names. UTF-16 ordering would sort the emoji before the fullwidth letter.
    emoji, fullwidth = "\U0001f3b5", "\uff21"
    members = [
        (group, item) for group in (1, 2) for item in (emoji, fullwidth, "", "b", None)
    ]
    members += [(None, ""), (None, "b"), (1, "once")]
    members_df = make_df(spark, members * 2, "group int, item string")
    assert_same_rows(
        most_similar_items(members_df, 2, small_group),
        [
            ("", 1, "b", 3, 1.0),
            ("b", 1, "", 3, 1.0),
            (emoji, 1, fullwidth, 2, 1.0),
            (fullwidth, 1, emoji, 2, 1.0),
            *((item, 2, fullwidth, 2, 2 / 3) for item in ("", "b")),
            *((item, 2, "", 2, 2 / 3) for item in (emoji, fullwidth)),
        ],
    )


@pytest.mark.parametrize(
    "members", [[], [(1, "a"), (1, "b")] * 2], ids=["empty", "one_group"]
)
def test_returns_empty_result_without_recurring_items(spark, members):
    similar_df = most_similar_items(
        make_df(spark, members, "group int, item string"), size=1
    )
    assert similar_df.collect() == []
    assert [dtype for _, dtype in similar_df.dtypes] == [
        "string",
        "int",
        "string",
        "bigint",
        "double",
    ]
