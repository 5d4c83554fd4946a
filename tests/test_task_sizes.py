"""Tests for per-task data volume and shuffle behavior as the input grows."""

import re
import time
from collections import Counter
from datetime import date
from itertools import combinations

import pyarrow
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from playmart import schemas
from playmart.operators import communities, cooccurrence, frames
from playmart.plans import facts
from playmart.schemas import BIGINT, struct_of
from playmart.sources.tables import TableLayout, WriteDistribution
from playmart.streaming import ingest, replay
from playmart.streaming.sinks import for_each_batch
from tests.builders import (
    make_catalog_df,
    make_df,
    make_log_df,
    make_plays_df,
    record,
    song,
)
from tests.compare import assert_same_rows, collect_rows


@pytest.fixture
def written_plans(monkeypatch, capsys) -> dict[str, str]:
    """Capture the physical plan of the latest write to each path."""
    plans = {}

    def with_plan_capture(write):
        def explain_and_write(writer, path, *args, **kwargs):
            writer._df.explain()
            plans[path] = capsys.readouterr().out
            write(writer, path, *args, **kwargs)

        return explain_and_write

    for method in ("parquet", "save"):
        monkeypatch.setattr(
            DataFrameWriter, method, with_plan_capture(getattr(DataFrameWriter, method))
        )
    return plans


@pytest.mark.parametrize("write", ["overwrite", "overwrite_partitions", "append"])
def test_in_place_write_creates_files_before_input_is_exhausted(spark, tmp_path, write):
    def generate_months_then_file_count(_):
        for _ in range(5):
            yield pyarrow.record_batch(
                {"month": [2, 1] * 10_000, "files": [0] * 20_000}
            )
        deadline = time.monotonic() + 20
        while (
            file_count := len(list(tmp_path.rglob("*.parquet")))
        ) < 2 and time.monotonic() < deadline:
            time.sleep(0.1)
        yield pyarrow.record_batch({"month": [3], "files": [file_count]})

    schema = struct_of(month=BIGINT, files=BIGINT)
    table = TableLayout("fact", schema, ("month",), WriteDistribution.IN_PLACE).at(
        spark, str(tmp_path)
    )
    df = spark.range(0, 1, 1, 1).mapInArrow(generate_months_then_file_count, schema)
    getattr(table, write)(df)
    assert_same_rows(table.read().distinct(), [(1, 0), (2, 0), (3, 2)])
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


def test_non_duplicate_records_are_written_without_a_shuffle(spark, tmp_path):
    records = [record(itemInSession=number) for number in range(200)]
    inbox = str(tmp_path / "inbox")
    root = str(tmp_path / "output")
    make_log_df(spark, records + records[:1]).coalesce(1).write.parquet(inbox)
    replay.run_available_now(
        ingest.deduplicate(replay.read_activity_stream(spark, inbox), root)
    )
    stored_df = ingest.UNIQUE_EVENTS.at(spark, root).read().select("itemInSession")
    item_numbers = [number for (number,) in stored_df.collect()]
    item_numbers.remove(0)
    assert item_numbers == list(range(1, 200))


def test_louvain_joins_on_shard_and_result_is_independent_of_shard_size(
    spark, monkeypatch, written_plans
):
    edges = [
        (a, b, 1) for clique in ("abcde", "vwxyz") for a, b in combinations(clique, 2)
    ]
    edges_df = make_df(
        spark, [*edges, ("a", "z", 1)], "src string, dst string, weight bigint"
    )
    baseline = dict(collect_rows(communities.louvain(edges_df)))
    assert [
        len({baseline[node] for node in nodes}) for nodes in ("abcde", "vwxyz", "az")
    ] == [1, 1, 2]
    monkeypatch.setattr(communities, "LINKS_PER_SHARD", 2)
    assert_same_rows(communities.louvain(edges_df), baseline.items())
    sweep_plans = [plan for plan in written_plans.values() if "at_home" in plan]
    assert sweep_plans and all(
        re.search(r"Join \[dst#\d+L, shard", plan) for plan in sweep_plans
    )


def test_cooccurrence_partition_count_scales_with_pair_count(
    spark, monkeypatch, written_plans
):
    monkeypatch.setattr(cooccurrence, "PAIRS_PER_TASK", 45)
    members_df = spark.range(200).selectExpr("id div 10 AS group", "id % 10 AS item")
    similar_df = cooccurrence.most_similar_items(members_df, size=1)
    assert_same_rows(
        similar_df, [(item, 1, int(item == 0), 20, 1.0) for item in range(10)]
    )
    (plan,) = (plan for path, plan in written_plans.items() if "playmart-pairs" in path)
    assert re.search(r"hashpartitioning\(group#\w+, 20\), REPARTITION_BY_NUM", plan)


def test_replay_batches_date_ranges_in_order_and_limits_file_size(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(replay, "RECORDS_PER_FILE", 2)
    monkeypatch.delattr(DataFrameWriter, "partitionBy")
    monkeypatch.setattr(
        replay, "scratch_folder", lambda _, purpose: str(tmp_path / purpose)
    )
    (tmp_path / "inbox").mkdir()
    records = [
        record() | {"file_date": date(2018, 11, day)} for day in (9, 1, 4, 2, 7) * 2
    ]
    batches = []

    def collect_batch_days(batch_df, _token):
        batches.append(sorted(row.file_date.day for row in batch_df.collect()))

    log_df = make_df(spark, records, schemas.DELIVERED_ACTIVITY).coalesce(1)
    replay.replay(
        log_df,
        lambda stream: for_each_batch(stream, str(tmp_path), "job", collect_batch_days),
    )
    assert batches == [[1, 1, 2, 2], [4, 4, 7, 7], [9, 9]]
    assert len(list((tmp_path / "inbox").rglob("*.parquet"))) == 5


def max_partition_size(df: DataFrame) -> int:
    return max(Counter(df.select(F.spark_partition_id()).collect()).values())


@pytest.mark.parametrize("size", [1_000, 4_000])
def test_join_partition_size_stays_bounded_as_plays_grow(
    spark, monkeypatch, no_broadcast, size
):
    monkeypatch.setattr(frames, "ROWS_PER_TASK", 100, raising=False)
    names = [str(n) for n in range(size)]
    hot_key_records = [record(artist="0", ts=n * 1000) for n in range(200)]
    plays_df = make_plays_df(
        spark, [record(artist=name) for name in names] + hot_key_records
    )
    catalog_df = make_catalog_df(
        spark, [song(artist_name=name, song_id=name) for name in names]
    )
    joined_df = facts.join_by_artist(plays_df, catalog_df)
    assert max_partition_size(joined_df) <= 200
    assert Counter(row.song_id for row in joined_df.collect()) == Counter(
        names + ["0"] * 200
    )
