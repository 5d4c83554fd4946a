"""Tests for the query plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql import DataFrame
from playmart.plans import facts
from playmart.registry import named_queries
from playmart.sources import json_files
from tests.builders import make_catalog_df, make_plays_df, record, song, write_files

QUERIES = named_queries()


@pytest.fixture
def plan_of(configure, capsys):
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def get_scanned_columns(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: (.*)", plan)
    ]


def test_time_dimension_scans_two_columns_and_shuffles_once(spark, tiny_data, plan_of):
    plan = plan_of(QUERIES["dim_time"](spark, tiny_data))
    assert get_scanned_columns(plan) == [{"ts", "page"}]
    assert "EqualTo(page,NextSong)" in plan
    assert plan.count("Exchange") == 1


def test_fact_join_broadcasts_small_catalog_without_shuffle(spark, tiny_data, plan_of):
    plan = plan_of(QUERIES["fact_plays"](spark, tiny_data))
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
    assert get_scanned_columns(plan) == [
        {
            "ts",
            "page",
            "userId",
            "level",
            "sessionId",
            "artist",
            "location",
            "userAgent",
        },
        {"song_id", "artist_id", "artist_name"},
    ]


@pytest.mark.parametrize("fact", [facts.songplay, facts.plays_by_track])
def test_hot_join_key_is_salted_when_catalog_is_large(
    spark, no_broadcast, plan_of, fact
):
    plays_df = make_plays_df(
        spark, [record()] * 10 + [record(artist=str(n)) for n in range(20)]
    )
    plan = plan_of(fact(plays_df, make_catalog_df(spark, [song()])))
    assert re.search(r"SortMergeJoin \[artist.*_row_salt", plan)


@pytest.mark.parametrize("name", ["top_artists_by_month", "weekly_song_chart"])
def test_top_n_queries_apply_group_limit_before_shuffle(
    spark, tiny_data, plan_of, name
):
    assert re.search(
        r"WindowGroupLimit.*Partial", plan_of(QUERIES[name](spark, tiny_data))
    )


def test_integrity_audit_aggregates_plays_before_joining(spark, tiny_data):
    def find_joined_scans(node, feeds_join: bool) -> list[str]:
        if node.nodeName() == "LogicalRelation":
            return [node.toString()] if feeds_join else []
        feeds_join = (
            node.nodeName() == "Join" or feeds_join and node.nodeName() != "Aggregate"
        )
        children = [
            node.children().apply(index) for index in range(node.children().size())
        ]
        return [
            scan for child in children for scan in find_joined_scans(child, feeds_join)
        ]

    def joins_raw_plays(name: str) -> bool:
        plan = QUERIES[name](spark, tiny_data)._jdf.queryExecution().optimizedPlan()
        return any("userAgent" in scan for scan in find_joined_scans(plan, False))

    assert joins_raw_plays("fact_plays") and not joins_raw_plays("star_integrity")


def test_small_json_files_are_read_into_few_partitions_with_source_paths(
    spark, tmp_path
):
    files = {f"song-data/{n}.json": [song(song_id=str(n))] for n in range(400)}
    catalog_df = json_files.read_catalog(spark, write_files(tmp_path, files))
    assert catalog_df.rdd.getNumPartitions() == 8
    actual = sorted(map(tuple, catalog_df.select("file_path", "song_id").collect()))
    assert actual == sorted(
        (path, records[0]["song_id"]) for path, records in files.items()
    )
