"""Test the on-disk layout, idempotency and failure recovery of batch jobs."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from playmart import schemas
from playmart.definitions import load_sql
from playmart.jobs import (
    current_songs,
    deliveries,
    months,
    quarantine,
    queries,
    rematch,
    sampling,
)
from playmart.plans import facts, star
from playmart.sources.paths import HadoopPath
from playmart.sources.tables import StoredTable
from tests.builders import (
    at,
    make_catalog_df,
    list_data_files,
    make_df,
    to_json_line,
    make_log_df,
    make_plays_df,
    record,
    count_rows_written,
    song,
    write_files,
)
from tests.compare import (
    assert_same_rows,
    assert_unique_positive,
    collect_rows,
    run_sql,
)
from tests.faults import stopped_after

SONGS = [
    song(),
    song(),
    song(song_id="SO2", artist_id="AR2", artist_name="Bo", year=None),
]
OCTOBER_RECORDS = [
    record(ts=at("2018-10-31 23:59:59")),
    record(ts=None),
    record(page="Home", userId="8"),
]
NOVEMBER_RECORDS = [
    record(ts=at("2018-11-01 00:00")),
    record(ts=at("2018-11-30 23:59:59"), artist="Bo"),
]
INPUT_FILES = {
    "song-data/A/A/A/1.json": SONGS[:2],
    "song-data/B/A/A/2.json": SONGS[2:],
    "log-data/2018/10/1.json": OCTOBER_RECORDS,
    "log-data/2018/11/1.json": NOVEMBER_RECORDS,
}
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Synthetic content used to simulate a corrupt data file.
INVALID_PARQUET_CONTENT = ["not Parquet"]


@pytest.fixture
def input_root(tmp_path) -> str:
    return write_files(tmp_path / "input", INPUT_FILES)


@pytest.fixture
def root(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def catalog(spark):
    return make_catalog_df(spark, SONGS)


def list_partition_dirs(path: str) -> set[str]:
    return {str(Path(file).parent) for file in list_data_files(path)}


def assert_fact_table_matches(spark, root, records, catalog_df):
    stored_df = star.SONGPLAY.at(spark, root).read()
    expected_df = facts.build_songplay_fact(make_plays_df(spark, records), catalog_df)
    assert_same_rows(stored_df.drop("songplay_id"), expected_df)
    assert_unique_positive([row[0] for row in collect_rows(stored_df)])


def test_deliveries_append_exactly_once_after_full_refresh(spark, root, catalog):
    fact_table = star.SONGPLAY.at(spark, root)
    fact_table.overwrite(
        facts.build_songplay_fact(make_plays_df(spark, OCTOBER_RECORDS), catalog)
    )
    files_before = list_data_files(fact_table.path)
    batches = [
        ("a", NOVEMBER_RECORDS),
        ("empty", []),
        ("late", OCTOBER_RECORDS),
        ("a", NOVEMBER_RECORDS),
        ("empty", []),
    ]
    loaded = [
        deliveries.load_delivery(make_plays_df(spark, records), catalog, root, name)
        for name, records in batches
    ]
    assert loaded == [True, True, True, False, False]
    assert files_before.items() < list_data_files(fact_table.path).items()
    assert_fact_table_matches(
        spark, root, OCTOBER_RECORDS + NOVEMBER_RECORDS + OCTOBER_RECORDS, catalog
    )


@pytest.mark.parametrize(
    "stop",
    [
        (StoredTable, "overwrite", 1),
        (HadoopPath, "rename", 1),
        (HadoopPath, "rename", 3),
    ],
)
def test_recovers_partially_committed_delivery(spark, root, catalog, stop):
    def load(name, records):
        deliveries.load_delivery(make_plays_df(spark, records), catalog, root, name)

    with stopped_after(*stop):
        load("a", OCTOBER_RECORDS + NOVEMBER_RECORDS)
    load("b", NOVEMBER_RECORDS)
    load("a", OCTOBER_RECORDS + NOVEMBER_RECORDS)
    assert_fact_table_matches(
        spark, root, OCTOBER_RECORDS + NOVEMBER_RECORDS * 2, catalog
    )


def test_non_broadcast_catalog_join_avoids_small_files(
    spark, no_broadcast, configure, root
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    artists = [str(i) for i in range(100)]
    plays_df = make_plays_df(
        spark,
        [event | {"artist": name} for name in artists for event in OCTOBER_RECORDS],
    )
    catalog_df = make_catalog_df(spark, [song(artist_name=name) for name in artists])
    star.SONGPLAY.at(spark, root).overwrite(
        facts.build_songplay_fact(plays_df, catalog_df)
    )
    assert len(list_data_files(root)) == len(list_partition_dirs(root)) == 2


def test_interrupted_compaction_preserves_ids_and_later_deliveries(
    spark, root, catalog
):
    fact_table = deliveries.DELIVERED_SONGPLAY.at(spark, root)
    plays_df = make_plays_df(spark, NOVEMBER_RECORDS)
    for name in "ab":
        deliveries.load_delivery(plays_df, catalog, root, name)
    rows_before = collect_rows(fact_table.read())
    with stopped_after(HadoopPath, "rename"):
        deliveries.compact_month(spark, root, 2018, 11)
    deliveries.load_delivery(plays_df, catalog, root, "c")
    deliveries.compact_month(spark, root, 2018, 11)

    assert len(list_data_files(fact_table.path)) == 1
    assert_same_rows(fact_table.read().filter("delivery != 'c'"), rows_before)
    assert_fact_table_matches(spark, root, NOVEMBER_RECORDS * 3, catalog)


def test_detects_stale_months_by_row_count_mismatch(spark, root, catalog):
    fact_table = star.SONGPLAY.at(spark, root)
    fact_table.overwrite(
        facts.build_songplay_fact(make_plays_df(spark, OCTOBER_RECORDS), catalog)
    )
    all_plays_df = make_plays_df(
        spark,
        [*OCTOBER_RECORDS, *NOVEMBER_RECORDS, record(ts=None), record(artist="Nobody")],
    )
    assert_same_rows(
        months.find_stale_months(all_plays_df, catalog, root),
        [(2018, 11, 0, 3), (None, None, 2, 4)],
    )


def test_backfill_overwrites_only_target_month(spark, root, catalog):
    fact_table = star.SONGPLAY.at(spark, root)
    fact_table.overwrite(
        facts.build_songplay_fact(
            make_plays_df(spark, OCTOBER_RECORDS + NOVEMBER_RECORDS[:1]), catalog
        )
    )
    other_month_files = {
        item
        for item in list_data_files(fact_table.path).items()
        if "month=11" not in item[0]
    }
    for _ in range(2):
        months.backfill_month(
            make_plays_df(spark, OCTOBER_RECORDS * 2 + NOVEMBER_RECORDS),
            catalog,
            root,
            2018,
            11,
        )
        assert_fact_table_matches(
            spark, root, OCTOBER_RECORDS + NOVEMBER_RECORDS, catalog
        )

    months.backfill_month(
        make_plays_df(spark, OCTOBER_RECORDS), catalog, root, 2018, 11
    )
    assert_fact_table_matches(spark, root, OCTOBER_RECORDS, catalog)
    assert other_month_files <= list_data_files(fact_table.path).items()


def test_month_report_prunes_other_partitions(spark, root, catalog):
    fact_table = star.SONGPLAY.at(spark, root)
    fact_table.overwrite(
        facts.build_songplay_fact(make_plays_df(spark, NOVEMBER_RECORDS), catalog)
    )
    write_files(
        Path(root),
        {"songplay/year=2018/month=10/unreadable.parquet": INVALID_PARQUET_CONTENT},
    )
    assert_same_rows(
        months.month_report(spark, root, 2018, 11),
        [("AR1", "free", 2, 1, 1), ("AR2", "free", 1, 1, 1)],
    )


def test_song_upserts_are_order_independent_and_recover_from_interruption(
    spark, root, catalog
):
    older_date = date(2018, 10, 1)
    newer_date = date(2018, 10, 8)
    older_updates = [
        song(year=2020, file_date=older_date),
        song(song_id="SO3", file_date=older_date),
    ]
    newer_updates = [
        song(year=None, artist_id="AR9", file_date=newer_date),
        SONGS[2] | {"file_date": newer_date},
    ]

    def upsert(records):
        current_songs.upsert_songs(
            make_df(spark, records, schemas.DELIVERED_CATALOG), root
        )

    current_songs.store_songs(catalog, root)
    with stopped_after(StoredTable, "overwrite_partitions"):
        upsert(newer_updates)
    upsert(newer_updates)
    upsert(older_updates)
    assert_same_rows(
        current_songs.read_songs(spark, root).drop("title", "duration"),
        [
            ("SO1", "AR9", None, newer_date, "updated"),
            ("SO2", "AR2", None, newer_date, "unchanged"),
            ("SO3", "AR1", 1999, older_date, "inserted"),
        ],
    )


def test_small_song_upsert_rewrites_few_buckets(spark, root):
    songs = [song(song_id=f"SO{i}") for i in range(2500)]
    current_songs.store_songs(make_catalog_df(spark, songs), root)
    updates = [
        row | {"year": 2020, "file_date": date(2018, 10, 1)} for row in songs[:3]
    ]
    updates_df = make_df(spark, updates, schemas.DELIVERED_CATALOG)
    assert (
        count_rows_written(lambda: current_songs.upsert_songs(updates_df, root), root)
        < 400
    )
    year_counts_df = (
        current_songs.CURRENT_SONGS.at(spark, root).read().groupBy("year").count()
    )
    assert_same_rows(year_counts_df, [(1999, 2497), (2020, 3)])


def test_rematch_rewrites_only_months_with_new_matches(spark, root, catalog):
    records = [*OCTOBER_RECORDS, record(), record(song="New"), record(song="Never")]
    rematch.store_plays(make_plays_df(spark, records), catalog, root)
    table = rematch.TRACK_PLAYS.at(spark, root)
    files_before = list_data_files(table.path)
    late_songs_df = make_catalog_df(
        spark, [song(song_id="SO0"), song(song_id="SO7", title="New")]
    )

    rematch.rematch(late_songs_df, root)
    files_after = list_data_files(table.path)
    assert {
        str(Path(file).parent) for file, _ in files_before.items() ^ files_after.items()
    } == {"year=2018/month=11"}
    assert_same_rows(
        table.read().select("song_id"), [("SO1",)] * 3 + [("SO7",), (None,)]
    )
    rematch.rematch(late_songs_df, root)
    assert list_data_files(table.path) == files_after


def test_non_blank_lines_are_either_accepted_or_quarantined(spark, root):
    # The invalid lines are synthetic test data.
    texts = [
        to_json_line(song()),
        "",
        "oops",
        to_json_line(song(year="?", duration=[])),
        '{"x": {}}',
    ]
    lines_df = make_df(
        spark, [("a.json", n, text) for n, text in enumerate(texts, 1)], schemas.LINES
    )
    quarantine.quarantine(lines_df, schemas.CATALOG, root, "catalog")
    accepted_df = (
        quarantine.accepted_layout("catalog", schemas.CATALOG).at(spark, root).read()
    )
    assert_same_rows(
        accepted_df, [("a.json", 1, *song().values()), ("a.json", 5, *[None] * 9)]
    )
    assert_same_rows(
        quarantine.quarantine_layout("catalog")
        .at(spark, root)
        .read()
        .drop("file_path"),
        [(3, "malformed", None, "oops"), (4, "wrong_type", "duration,year", texts[3])],
    )


def test_user_sampling_keeps_full_histories_and_is_independent_of_other_rows(
    spark, root
):
    raw_user_ids = [
        template.format(user)
        for user in range(1000)
        for template in ("{}", " {} ", "00{}")
    ]
    log_df = make_log_df(
        spark, [record(userId=user) for user in [*raw_user_ids, "", "x", None]]
    )
    sample_df = sampling.store_sample(log_df, root, share=0.1, seed=3).read()
    sampled_users = {int(user) for (user,) in collect_rows(sample_df.select("userId"))}
    assert abs(len(sampled_users) - 100) <= 39
    assert_same_rows(
        sample_df, log_df.filter(F.col("userId").try_cast("int").isin(sampled_users))
    )

    subset_df = make_log_df(spark, [record(userId=str(user)) for user in range(500)])
    subset_sample_df = sampling.sample_users(subset_df, share=0.1, seed=3).select(
        F.col("userId").cast("int")
    )
    assert_same_rows(
        subset_sample_df, [(user,) for user in sampled_users if user < 500]
    )
    assert sampling.sample_users(log_df, share=1, seed=3).count() == len(raw_user_ids)


def test_sampling_preserves_per_user_counts(spark, small_data):
    sampled_rows = collect_rows(queries.sample_listeners(spark, small_data))
    _, all_rows = run_sql(small_data, load_sql("playmart.jobs", "user_activity"))
    assert set() < set(sampled_rows) < set(all_rows)
