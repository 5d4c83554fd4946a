"""Tests for stored tables and partition updates."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from playmart.schemas import BIGINT, STRING, struct_of
from playmart.sources.deltas import DeltaLayout
from playmart.sources.paths import HadoopPath
from playmart.sources.tables import TableLayout, WriteDistribution, StoredTable
from playmart.sources.updates import PartitionUpdate, update_partitions
from tests.builders import list_data_files, make_df
from tests.compare import assert_same_rows
from tests.faults import stopped_after

COUNTS_LAYOUT = TableLayout(
    "counts", struct_of(year=BIGINT, name=STRING, n=BIGINT), partition_by=("year",)
)
ROWS = [(1999, "a", 1), (2000, "b", 2), (None, "c", 3)]


@pytest.fixture
def table(spark, tmp_path) -> StoredTable:
    stored_table = COUNTS_LAYOUT.at(spark, str(tmp_path))
    stored_table.overwrite(make_df(spark, ROWS, COUNTS_LAYOUT.schema))
    return stored_table


def add_ten(table: StoredTable, token: str) -> None:
    def build_update() -> PartitionUpdate:
        return PartitionUpdate(
            table.read_partitions(["year=1999"]).withColumn("n", F.col("n") + 10)
        )

    update_partitions(table, build_update, token)


def test_partition_columns_preserve_position_and_type(table):
    assert table.read().schema == COUNTS_LAYOUT.schema
    assert_same_rows(table.read(), ROWS)


def test_special_strings_round_trip_as_partition_values(spark, tmp_path):
    names = [
        "007",
        "1.0",
        "1e3",
        "2018-11-01",
        "null",
        " a ",
        "a%20b",
        "a/b=c",
        "*?[x]",
        "é",
        "..",
    ]
    rows = [(1999, name, 1) for name in names]
    layout = TableLayout(
        "names", COUNTS_LAYOUT.schema, ("year", "name"), WriteDistribution.BY_RANGE
    )
    table = layout.at(spark, str(tmp_path))
    table.overwrite(make_df(spark, [*rows, (1999, "", 1)], COUNTS_LAYOUT.schema))
    assert_same_rows(table.read(), [*rows, (1999, None, 1)])


def test_partition_names_match_directory_names(table):
    names = table.partitions_of(table.read())
    assert names == sorted(
        Path(file).parent.name for file in list_data_files(table.path)
    )
    assert_same_rows(table.read_partitions(names[1:]), ROWS[1:])


@pytest.mark.parametrize("kept", [ROWS[:1], []])
def test_overwrite_removes_stale_partitions(spark, configure, table, kept):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    table.overwrite(make_df(spark, kept, COUNTS_LAYOUT.schema))
    assert_same_rows(table.read(), kept)


def test_append_ignores_task_output_left_by_killed_job(spark, table):
    stale_task_dir = (
        f"{table.path}/_temporary/0/task_201811150000_0001_m_000000/year=1999"
    )
    make_df(spark, ROWS[:1], COUNTS_LAYOUT.schema).drop("year").write.parquet(
        stale_task_dir
    )
    table.append(make_df(spark, ROWS[:1], COUNTS_LAYOUT.schema))
    assert_same_rows(table.read(), ROWS + ROWS[:1])


def test_large_partition_is_written_by_multiple_tasks(spark, configure, table):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"})
    year = F.when(F.col("id") % 1000 == 0, 2000).otherwise(1999)
    df = spark.range(0, 50_000, 1, 8).withColumns(
        {"year": year, "name": F.lit("x"), "n": "id"}
    )
    table.overwrite(df)
    partition_dirs = [Path(file).parent.name for file in list_data_files(table.path)]
    assert partition_dirs.count("year=1999") > 2
    assert partition_dirs.count("year=2000") == 1


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_small_partition_is_written_as_single_file(spark, configure, table, adaptive):
    configure({"spark.sql.adaptive.enabled": adaptive})
    table.overwrite(make_df(spark, ROWS * 8, COUNTS_LAYOUT.schema).repartition(4))
    assert len(list_data_files(table.path)) == len(ROWS)


def test_update_is_idempotent_per_token_and_rewrites_only_affected_partitions(table):
    files_before = list_data_files(table.path)
    for token in ("first", "first", "second"):
        add_ten(table, token)
    assert_same_rows(table.read(), [(1999, "a", 21), *ROWS[1:]])
    assert len(files_before.items() & list_data_files(table.path).items()) == 2


@pytest.mark.parametrize(
    "stop",
    [
        (StoredTable, "overwrite"),
        (HadoopPath, "write_text"),
        (HadoopPath, "rename"),
        (StoredTable, "overwrite_partitions"),
    ],
    ids=lambda failure_point: failure_point[1],
)
def test_update_recovers_from_failure_after_any_step(table, stop):
    with stopped_after(*stop):
        add_ten(table, "first")
    add_ten(table, "first")
    assert_same_rows(table.read(), [(1999, "a", 11), *ROWS[1:]])


def test_update_restores_partition_lost_during_swap(table):
    with stopped_after(HadoopPath, "rename"):
        add_ten(table, "first")
    table.clear_partition("year=1999")
    add_ten(table, "second")
    assert_same_rows(table.read(), [(1999, "a", 21), *ROWS[1:]])


def test_update_can_empty_a_partition(table):
    def move_to_2001() -> PartitionUpdate:
        moved_df = table.read_partitions(["year=1999"]).withColumn("year", F.lit(2001))
        return PartitionUpdate(moved_df, may_vacate=["year=1999"])

    update_partitions(table, move_to_2001)
    assert_same_rows(table.read(), [(2001, "a", 1), *ROWS[1:]])


@pytest.mark.parametrize(
    "stop",
    [
        (StoredTable, "overwrite"),
        (HadoopPath, "rename"),
        (StoredTable, "overwrite_partitions"),
        (StoredTable, "clear_partition"),
    ],
    ids=lambda failure_point: failure_point[1],
)
def test_deltas_apply_exactly_once_and_compact_by_tier_after_failure(
    spark, tmp_path, stop
):
    def sum_counts(df):
        return df.groupBy("year", "name").agg(F.sum("n").alias("n"))

    table = DeltaLayout(
        "counts", COUNTS_LAYOUT.schema, sum_counts, "year", fan_in=2
    ).at(spark, str(tmp_path))
    delta_df = make_df(spark, ROWS, COUNTS_LAYOUT.schema)
    for token in "abac":
        table.add(delta_df, token)
    with stopped_after(*stop):
        table.add(delta_df, "d")
    for token in "de":
        table.add(delta_df, token)
    assert_same_rows(table.read(), [(year, name, 5 * n) for year, name, n in ROWS])
    assert_same_rows(table.stored.read().groupBy("tier").count(), [(0, 3), (2, 3)])
