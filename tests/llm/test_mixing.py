"""Test Pfair source mixing: the lag bound on every schedule prefix, and edge cases."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playmart.llm.mixing import unimax_weights, mix_sources, build_pfair_schedule
from playmart.llm.queries import source_mixture
from tests.llm.corpus import EDGE_CASE_TEXTS, stored_rows, with_conflicting_columns

SCHEMA = "doc_id long, text string, source string"


def assert_within_one_block(schedule: list, weights: dict) -> None:
    for source, weight in weights.items():
        allocated_blocks = np.cumsum(
            [scheduled_source == source for scheduled_source in schedule]
        )
        scaled_target = weight * np.arange(1, len(schedule) + 1)
        assert np.abs(
            allocated_blocks * sum(weights.values()) - scaled_target
        ).max() < sum(weights.values())


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 60), min_size=1, max_size=12).filter(any))
def test_schedule_lag_stays_within_one_block(weights):
    assert_within_one_block(build_pfair_schedule(weights) * 2, dict(enumerate(weights)))


def test_unimax_keeps_small_sources_and_splits_remaining_budget():
    assert unimax_weights(np.array([100, 5, 40, 1]), 66).tolist() == [30, 5, 30, 1]


def test_documents_follow_schedule_until_source_is_exhausted(spark):
    sources = ["big"] * 900 + ["mid"] * 120 + [None] * 200 + ["unlisted"] * 10
    docs_df = spark.createDataFrame(
        [(doc_id, "x" * 9, name) for doc_id, name in enumerate(sources)], SCHEMA
    )
    weights = {"big": 5, "mid": 3, None: 2}
    rows = mix_sources(docs_df, weights, block_bytes=20).collect()
    assert sorted(row.doc_id for row in rows) == list(range(len(sources)))
    assert {row.slot for row in rows if row.source == "unlisted"} == {None}

    docs_per_block = Counter((row.slot, row.source) for row in rows if row.selected)
    assert sorted(slot for slot, _ in docs_per_block) == list(range(200))
    assert set(docs_per_block.values()) == {2}
    assert_within_one_block([source for _, source in sorted(docs_per_block)], weights)
    repartitioned_rows = mix_sources(
        docs_df.repartition(5), weights, block_bytes=20
    ).collect()
    assert Counter(repartitioned_rows) == Counter(rows)


def test_dominant_source_is_downsampled_within_max_loss(spark):
    sources = ["hot"] * 700 + ["a"] * 200 + ["b"] * 100
    docs_df = spark.createDataFrame(
        [(doc_id, "x" * 9, name) for doc_id, name in enumerate(sources)], SCHEMA
    )
    mixture_df = mix_sources(docs_df, block_bytes=10).filter("selected")
    assert dict(mixture_df.groupBy("source").count().collect()) == {
        "hot": 500,
        "a": 200,
        "b": 100,
    }


@pytest.mark.parametrize("max_loss", [0.2, 0])
def test_long_tail_sources_are_fully_selected_across_periods(spark, max_loss):
    tail_sizes = {f"small-{size}": size for size in range(1, 61)}
    sources = ["hot"] * 100_000 + [
        name for name, size in tail_sizes.items() for _ in range(size)
    ]
    docs_df = spark.createDataFrame(
        [(doc_id, "x" * 9, name) for doc_id, name in enumerate(sources)], SCHEMA
    )
    mixture_df = mix_sources(docs_df, max_loss=max_loss, block_bytes=10).filter(
        "selected"
    )
    selected_counts = Counter(dict(mixture_df.groupBy("source").count().collect()))
    assert (Counter(tail_sizes) - selected_counts).total() == 0
    assert 1 - max_loss <= selected_counts.total() / len(sources) < 1 - max_loss + 0.001


def test_mixture_has_contiguous_offsets_and_meets_target_weights(spark, medium_data):
    doc_bytes = {
        doc_id: len(text.encode()) + 1
        for doc_id, text in stored_rows(medium_data, "doc_id", "text")
    }
    rows = source_mixture(spark, medium_data).orderBy("byte_offset").collect()
    offsets, selected_bytes = Counter(), Counter()
    for row in rows:
        assert row.byte_offset == offsets[row.source]
        assert row.release <= row.slot < row.deadline
        offsets[row.source] += doc_bytes[row.doc_id]
        selected_bytes[row.source] += doc_bytes[row.doc_id] * row.selected
    assert offsets.total() == sum(doc_bytes.values())
    expected_bytes = sum(
        min(source_bytes, offsets.total() / len(offsets))
        for source_bytes in offsets.values()
    )
    assert selected_bytes.total() == pytest.approx(expected_bytes, rel=0.01)
    for source, weight in {(row.source, row.target_weight) for row in rows}:
        assert selected_bytes[source] / selected_bytes.total() == pytest.approx(
            weight, abs=0.005
        )


def test_handles_edge_case_rows(spark):
    rows = [
        (None, text, source) for text in EDGE_CASE_TEXTS for source in (None, "", "a")
    ] * 2
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "slot", "size", "name", "a.b", "_0"
    )
    mixed_rows = mix_sources(docs_df).collect()
    assert Counter(row[:3] for row in mixed_rows) == Counter(rows)
    assert len({(row.source, row.byte_offset) for row in mixed_rows}) == len(rows)
    assert all(
        row.slot >= 0 and row["size"] == row["a.b"] == row["_0"] == "mine"
        for row in mixed_rows
    )
    assert mix_sources(docs_df.limit(0)).count() == 0
    assert mix_sources(docs_df, {"absent": 1}).filter("selected").count() == 0
    with pytest.raises(ValueError, match="negative"):
        mix_sources(docs_df, {"a": -1})
