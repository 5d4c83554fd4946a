"""Tests for the star schema on a small dataset with hand-computed expected results."""

import json

import pytest

from playmart.plans import dimensions, facts, history
from playmart.plans.events import to_events, to_plays
from playmart.plans.star import LAYOUTS, Star
from playmart.quality import audits, profiles, reconcile
from tests.builders import make_catalog_df, make_log_df, make_plays_df, record, song
from tests.compare import assert_same_rows, assert_unique_positive, collect_rows

NULL_COORDINATES = {"artist_longitude": None, "artist_latitude": None}
CATALOG = [
    song(),
    song(),
    song(
        song_id="SO2",
        title="Beta",
        year=0,
        duration=180.0,
        artist_location="",
        **NULL_COORDINATES
    ),
    song(
        song_id="SO3", title="Gamma", artist_id="AR2", duration=240.25, artist_name="Bo"
    ),
    song(
        song_id="SO4",
        title="Delta",
        artist_id="AR3",
        year=None,
        artist_name=None,
        **NULL_COORDINATES
    ),
]
NULL_TRACK_FIELDS = {"artist": None, "song": None, "length": None}
LOG_RECORDS = [
    record(ts=1704067207001),
    record(ts=1704067207999, level="paid", artist="Bo", song="Gamma", length=240.25),
    record(ts=1706731200000, userId="8", artist="ann"),
    record(ts=1719821100000, userId="8", **NULL_TRACK_FIELDS),
    record(ts=1735499100000, userId="8", artist="Bo", song="Other", length=1.0),
    record(ts=1704067300000, page="Home", userId="", **NULL_TRACK_FIELDS),
    record(ts=1704067400000, page="Home", userId="9", **NULL_TRACK_FIELDS),
]


@pytest.fixture
def events(spark):
    return to_events(make_log_df(spark, LOG_RECORDS))


@pytest.fixture
def catalog(spark):
    return make_catalog_df(spark, CATALOG)


@pytest.fixture
def star(events, catalog):
    return Star.build(events, catalog)


def test_output_schemas_match_table_layouts(star):
    for layout in LAYOUTS:
        assert (
            star.tables()[layout.name].schema.simpleString()
            == layout.schema.simpleString()
        )


def test_dimensions_deduplicate_by_full_row_not_by_id(star):
    assert_same_rows(
        star.songs.select("song_id"), [("SO1",), ("SO2",), ("SO3",), ("SO4",)]
    )
    assert_same_rows(
        star.artists.select("artist_id"), [("AR1",), ("AR1",), ("AR2",), ("AR3",)]
    )
    assert_same_rows(
        star.users.select("user_id", "level"),
        [(7, "free"), (7, "paid"), (8, "free"), (9, "free"), (None, "free")],
    )


def test_time_dimension_covers_matched_and_unmatched_plays_at_second_grain(star):
    assert_same_rows(
        star.time,
        [
            ("05:00:07", "5", "1", 1, 1, 2024, 2),
            ("01:00:00", "1", "1", 5, 2, 2024, 5),
            ("13:05:00", "1", "1", 27, 7, 2024, 2),
            ("00:05:00", "12", "30", 1, 12, 2024, 2),
        ],
    )


def test_songplay_joins_each_play_to_all_catalog_records_for_its_artist(star):
    assert_same_rows(
        star.songplay.select("song_id", "year", "month"),
        [
            ("SO1", 2024, 1),
            ("SO1", 2024, 1),
            ("SO2", 2024, 1),
            ("SO3", 2024, 1),
            ("SO3", 2024, 12),
        ],
    )
    assert_unique_positive([row[0] for row in collect_rows(star.songplay)])


def test_duplicate_input_multiplies_fact_rows_but_not_dimension_rows(
    star, events, catalog
):
    duplicated_star = Star.build(
        events.union(events).repartition(3), catalog.union(catalog)
    )
    for name in ("songs", "artists", "users", "time"):
        assert_same_rows(duplicated_star.tables()[name], star.tables()[name])
    baseline_rows = collect_rows(star.songplay.drop("songplay_id"))
    assert_same_rows(duplicated_star.songplay.drop("songplay_id"), baseline_rows * 4)
    assert_unique_positive([row[0] for row in collect_rows(duplicated_star.songplay)])


def test_keyed_fact_joins_to_dimensions_without_fan_out(events, catalog):
    plays_df = to_plays(events)
    history_df = history.build_level_history(events)
    joined_df = (
        facts.with_dimension_keys(plays_df, catalog, history_df)
        .join(dimensions.build_keyed_time_dim(plays_df), "event_time")
        .join(
            history_df.withColumnRenamed("version", "level_version"),
            ["user_id", "level_version"],
        )
        .join(dimensions.resolve_artists(catalog), "artist_id", "left")
    )
    assert_same_rows(
        joined_df.select("hour", "level", "artist_name"),
        [
            (5, "free", "Ann"),
            (5, "paid", "Bo"),
            *((hour, "free", None) for hour in (1, 13, 0)),
        ],
    )


def test_track_fact_has_one_row_per_play(events, catalog):
    fact_df = facts.plays_by_track(to_plays(events), catalog)
    assert_same_rows(
        fact_df.select("song_id"), [("SO1",), ("SO3",), (None,), (None,), (None,)]
    )


def test_latest_users(events):
    latest_df = dimensions.get_latest_users(events).select("user_id", "level")
    assert_same_rows(latest_df, [(7, "paid"), (8, "free"), (9, "free")])


def test_stable_keys_are_unchanged_by_reordered_and_added_rows(spark, events, catalog):
    before = collect_rows(
        facts.build_songplays_with_stable_keys(to_plays(events), catalog)
    )
    extended_df = make_plays_df(
        spark, [record(), *reversed(LOG_RECORDS), LOG_RECORDS[0]]
    ).repartition(3)
    after = collect_rows(facts.build_songplays_with_stable_keys(extended_df, catalog))
    assert set(before) < set(after)
    assert len({row[0] for row in after}) == len(after) == len(before) + 6


@pytest.mark.parametrize(
    ("log", "tables_with_rows"),
    [(LOG_RECORDS[::-1], 5), (LOG_RECORDS[2:4], 4), ([], 2)],
)
def test_preview_returns_one_row_per_non_empty_table(
    spark, catalog, log, tables_with_rows
):
    events_df = to_events(make_log_df(spark, log))
    tables = Star.build(events_df, catalog).tables()
    preview_rows = collect_rows(
        profiles.preview(Star.glimpse(events_df, catalog).tables())
    )
    assert sorted(name for name, _, _ in preview_rows) == sorted(
        Star._fields[:tables_with_rows]
    )
    for name, column_count, row_json in preview_rows:
        row = json.loads(row_json)
        assert list(row) == tables[name].columns and column_count == len(row)
        assert row.pop("songplay_id", 1) > 0
        assert tuple(row.values()) in collect_rows(tables[name].drop("songplay_id"))


def test_audits_detect_missing_and_duplicate_dimension_rows(star, events):
    corrupted_star = star._replace(
        songs=star.songs.filter("song_id != 'SO1'"), users=star.users.union(star.users)
    )
    assert dict(
        collect_rows(audits.star_integrity(corrupted_star, to_plays(events)))
    ) == {
        "repeated_song_id": 0,
        "repeated_artist_id": 1,
        "repeated_user_id": 3,
        "orphan_song_id": 2,
        "orphan_artist_id": 0,
        "orphan_user_id": 0,
        "unmatched_plays": 2,
        "shared_artist_name": 0,
    }
    assert_same_rows(
        reconcile.reconcile_star(star, corrupted_star),
        [
            ("songs", 1, 0),
            ("artists", 0, 0),
            ("users", 0, 5),
            ("time", 0, 0),
            ("songplay", 0, 0),
        ],
    )
