"""Tests for streaming jobs with late-arriving data and failures that force a batch replay."""

import os
from datetime import datetime

import pytest

from playmart.plans import star
from playmart.plans.events import to_events, to_plays
from playmart.sources import json_files
from playmart.sources.appends import AppendJournal
from playmart.sources.deltas import DeltaTable
from playmart.sources.paths import HadoopPath
from playmart.sources.tables import StoredTable
from playmart.streaming import counts, ingest, sessions, users
from playmart.streaming.replay import read_activity_stream, run_available_now
from playmart.streaming.sinks import for_each_batch
from tests.builders import (
    at,
    make_catalog_df,
    make_log_df,
    record,
    count_rows_written,
    song,
    write_files,
)
from tests.compare import assert_same_rows, assert_unique_positive, collect_rows
from tests.faults import stopped_after

HALF_HOUR_MS = 1_800_000


class FileStreamHarness:
    """Test harness with a landing directory, a file stream that reads it, and an output root."""

    def __init__(self, spark, base_dir):
        (base_dir / "inbox").mkdir()
        self.spark = spark
        self.path = str(base_dir / "inbox")
        self.root = str(base_dir / "output")
        self.activity = read_activity_stream(spark, self.path)
        self.events = to_events(self.activity)
        self.plays = to_plays(self.events)

    def deliver(self, job, *records, stop_after=None):
        """Append records and run the job, first injecting a failure after ``stop_after`` if set."""
        make_log_df(self.spark, records).write.mode("append").parquet(self.path)
        if stop_after:
            with stopped_after(
                DeltaTable if stop_after == "add" else StoredTable, stop_after
            ):
                run_available_now(job)
        run_available_now(job)


@pytest.fixture
def inbox(spark, tmp_path) -> FileStreamHarness:
    return FileStreamHarness(spark, tmp_path)


@pytest.mark.parametrize(
    "stop",
    [
        (StoredTable, "append", 2),
        (HadoopPath, "rename", 2),
        (AppendJournal, "append", 1),
    ],
)
def test_streaming_ingest_matches_batch_star_schema(spark, tmp_path, stop):
    first_batch = [record(), record(ts=None, userId="")]
    second_batch = [*first_batch, record(ts=at("2018-10-01 10:00"), userId="8")]
    catalog_df = make_catalog_df(spark, [song(), song()])
    root = str(tmp_path / "output")
    input_root = write_files(
        tmp_path / "input", {"log-data/2018/11/1.json": first_batch}
    )
    events_df = to_events(json_files.stream_activity(spark, input_root))
    job = ingest.load_activity(events_df, catalog_df, root)
    run_available_now(job)

    new_files = {
        "log-data/2018/12/1.json": second_batch,
        "log-data/2018/12/1.json.tmp": second_batch,
    }
    write_files(tmp_path / "input", new_files)
    # A file that is moved into place keeps its old modification time.
    os.utime(tmp_path / "input/log-data/2018/12/1.json", (1_543_622_400, 1_543_622_400))
    with stopped_after(*stop):
        run_available_now(job)
    run_available_now(job)

    expected = star.Star.build(
        to_events(make_log_df(spark, first_batch + second_batch)), catalog_df
    ).tables()
    for layout in (star.USERS, star.TIME, star.SONGPLAY):
        stored_df = layout.at(spark, root).read()
        assert_same_rows(
            stored_df.drop("songplay_id"), expected[layout.name].drop("songplay_id")
        )
    assert_unique_positive(
        [row[0] for row in collect_rows(star.SONGPLAY.at(spark, root).read())]
    )


def test_idempotency_token_is_stable_on_replay_and_differs_across_checkpoints(inbox):
    tokens = []

    def process_batch(batch_df, token):
        batch_df.count()
        tokens.append(token)
        assert len(tokens) > 1, "stopped on purpose"

    job = for_each_batch(inbox.activity, inbox.root, "first", process_batch)
    with pytest.raises(Exception, match="stopped on purpose"):
        inbox.deliver(job, record())
    run_available_now(job)
    run_available_now(
        for_each_batch(inbox.activity, inbox.root, "second", process_batch)
    )
    assert tokens[0] == tokens[1] != tokens[2]


def test_deduplicate_stores_each_record_once_with_all_fields(spark, inbox):
    unique_records = [
        record(),
        record(ts=None),
        record(length=0.0),
        record(song=""),
        record(song=None),
    ]
    job = ingest.deduplicate(inbox.activity, inbox.root)
    inbox.deliver(job, record(), *unique_records[:4])
    inbox.deliver(job, record(length=-0.0), *unique_records, stop_after="append")
    expected_df = make_log_df(spark, unique_records).drop("file_date")
    stored_df = ingest.UNIQUE_EVENTS.at(spark, inbox.root).read()
    assert_same_rows(stored_df.select(*expected_df.columns), expected_df)


def test_late_event_is_counted_without_overwriting_newer_user_state(spark, inbox):
    job = users.upsert_users(inbox.events, inbox.root)
    inbox.deliver(job, record(ts=20, level="paid"), record(userId="8", ts=20))
    late_batch = [record(ts=10), record(userId="8", ts=30, level=None)]
    inbox.deliver(job, *late_batch, stop_after="add")
    stored_df = users.CURRENT_USERS.at(spark, inbox.root).read()
    assert_same_rows(
        stored_df.select("user_id", "level", "last_ts", "event_count"),
        [(7, "paid", 20, 2), (8, None, 30, 2)],
    )


def test_late_plays_are_counted_in_their_event_time_hour(spark, inbox):
    job = counts.count_hourly_plays(inbox.plays, inbox.root)
    inbox.deliver(job, record(page="Home"))
    inbox.deliver(
        job, record(ts=at("2018-10-01 09:00")), record(ts=at("2019-01-01 00:00"))
    )
    late_play = record(ts=at("2018-10-01 09:59:59.999"), length=-1.0)
    inbox.deliver(job, late_play, stop_after="add")
    assert_same_rows(
        counts.HOURLY_PLAYS.at(spark, inbox.root).read().drop("level"),
        [(datetime(2018, 10, 1, 9), 2, 200.5), (datetime(2019, 1, 1), 1, 200.5)],
    )


def test_late_plays_update_trending_songs_across_week_boundary(spark, inbox):
    catalog_df = make_catalog_df(spark, [song(), song(song_id="SO2", title="Beta")])
    job = counts.rank_trending_songs(inbox.plays, catalog_df, inbox.root, size=1)
    monday_play = record(ts=at("2018-11-05 01:00"))
    inbox.deliver(job, monday_play, monday_play, monday_play | {"song": "Beta"})
    sunday_play = record(ts=at("2018-11-04 23:00"), song="Beta")
    inbox.deliver(job, sunday_play, sunday_play, stop_after="overwrite_partitions")
    trending_df = counts.TRENDING_SONGS.at(spark, inbox.root).read()
    assert_same_rows(
        trending_df.select("window_start", "song_id", "plays"),
        [
            (datetime(2018, 11, 4, 0), "SO2", 2),
            *((datetime(2018, 11, 4, hour), "SO2", 3) for hour in (6, 12, 18)),
            (datetime(2018, 11, 5, 0), "SO1", 2),
        ],
    )


def test_late_play_merges_sessions_across_week_boundary(spark, inbox):
    week_start_ms = 2550 * 7 * 86_400_000
    before = week_start_ms - HALF_HOUR_MS
    after = week_start_ms + HALF_HOUR_MS
    job = sessions.sessionize_plays(inbox.plays, inbox.root)
    inbox.deliver(
        job, *(record(ts=ts) for ts in (before, after, after + HALF_HOUR_MS + 1))
    )
    assert sessions.read_sessions(spark, inbox.root).count() == 3

    inbox.deliver(job, record(ts=week_start_ms), stop_after="overwrite_partitions")
    assert_same_rows(
        sessions.read_sessions(spark, inbox.root),
        [
            (7, before, after, 3),
            (7, after + HALF_HOUR_MS + 1, after + HALF_HOUR_MS + 1, 1),
        ],
    )


@pytest.mark.parametrize(
    ("start", "most_rows"),
    [
        (lambda inbox, _: users.upsert_users(inbox.events, inbox.root), 5),
        (lambda inbox, _: counts.count_hourly_plays(inbox.plays, inbox.root), 1),
        (
            lambda inbox, songs_df: counts.rank_trending_songs(
                inbox.plays, songs_df, inbox.root
            ),
            85,
        ),
        (lambda inbox, _: sessions.sessionize_plays(inbox.plays, inbox.root), 200),
    ],
    ids=["users", "hourly_plays", "trending_songs", "sessions"],
)
def test_small_batch_has_bounded_write_amplification(spark, inbox, start, most_rows):
    # 100 plays per day for 20 days, each with a distinct user and song.
    start_ts = at("2018-11-01 12:00")
    timestamps = [start_ts + n // 100 * 86_400_000 for n in range(2000)]
    history = [
        record(ts=ts, userId=f"{n}", song=f"{n}") for n, ts in enumerate(timestamps)
    ]
    songs_df = make_catalog_df(
        spark, [song(song_id=f"SO{n}", title=f"{n}") for n in range(2000)]
    )
    job = start(inbox, songs_df)
    inbox.deliver(job, *history)
    rows_written = count_rows_written(
        lambda: inbox.deliver(job, *history[1000:1005]), inbox.root
    )
    assert 0 < rows_written <= most_rows
