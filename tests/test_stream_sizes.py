"""Tests that per-task row counts in streaming jobs stay bounded as micro-batches grow."""

from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators import frames
from playmart.plans.events import to_events, to_plays
from playmart.sources.deltas import DeltaTable
from playmart.streaming import counts, sessions, users
from playmart.streaming.replay import read_activity_stream, run_available_now
from tests.builders import make_catalog_df, make_log_df, record, song
from tests.compare import assert_same_rows


@pytest.fixture
def task_sizes(monkeypatch):
    """Spy on a function to record per-partition row counts of its first DataFrame argument."""
    monkeypatch.setattr(frames, "ROWS_PER_TASK", 50, raising=False)

    def spy_on(target: object, name: str) -> list[int]:
        original, sizes = getattr(target, name), []

        def wrapper(*args):
            df = next(arg for arg in args if isinstance(arg, DataFrame))
            sizes.extend(Counter(df.select(F.spark_partition_id()).collect()).values())
            return original(*args)

        monkeypatch.setattr(target, name, wrapper)
        return sizes

    return spy_on


def deliver(spark, base_dir, build_job, *batches: list[dict]) -> None:
    landing_dir = str(base_dir / "inbox")
    for records in batches:
        make_log_df(spark, records).coalesce(1).write.mode("append").parquet(
            landing_dir
        )
        run_available_now(
            build_job(to_events(read_activity_stream(spark, landing_dir)))
        )


def test_stored_and_new_sessions_are_merged_in_small_tasks(spark, task_sizes, tmp_path):
    sizes = task_sizes(sessions, "merge_runs")
    root = str(tmp_path)
    gap_ms = sessions.SESSION_GAP_MILLIS
    first_batch = [
        record(userId=str(n), ts=ts) for n in range(200) for ts in (0, 2 * gap_ms)
    ]
    late_batch = [record(userId=str(n), ts=gap_ms) for n in range(100)]
    deliver(
        spark,
        tmp_path,
        lambda df: sessions.sessionize_plays(to_plays(df), root),
        first_batch,
        late_batch,
    )
    merged_sessions = [(n, 0, 2 * gap_ms, 3) for n in range(100)]
    separate_sessions = [
        (n, ts, ts, 1) for n in range(100, 200) for ts in (0, 2 * gap_ms)
    ]
    assert_same_rows(
        sessions.read_sessions(spark, root), merged_sessions + separate_sessions
    )
    assert max(sizes) <= 100


def test_trending_songs_are_counted_and_ranked_in_small_tasks(
    spark, task_sizes, tmp_path
):
    sizes = task_sizes(counts, "top_per_group")
    root = str(tmp_path)
    names = [f"{n:03d}" for n in range(400)]
    tracks = [
        song(song_id=name, artist_name="Ann", title=name, duration=1.0)
        for name in names
    ]
    first_batch = [record(artist="Ann", song=name, length=1.0) for name in names]

    def build_job(df):
        return counts.rank_trending_songs(
            to_plays(df), make_catalog_df(spark, tracks), root, 2
        )

    deliver(spark, tmp_path, build_job, first_batch, first_batch[-1:])
    trending_df = (
        counts.TRENDING_SONGS.at(spark, root)
        .read()
        .select("position", "song_id", "plays")
    )
    assert_same_rows(
        trending_df, [(1, "399", 2), (2, "000", 1)] * counts.SLOTS_PER_WINDOW
    )
    assert max(sizes) <= 100 * counts.SLOTS_PER_WINDOW


def test_upsert_users_sorts_only_latest_events_but_counts_all(
    spark, task_sizes, tmp_path
):
    sizes = task_sizes(DeltaTable, "add")
    root = str(tmp_path)
    older = [record(userId="1", ts=ts, level="paid") for ts in range(500)]
    tied = [
        record(userId="1", ts=500, itemInSession=item, level=level)
        for item, level in [(None, "paid"), (-1, "free")]
    ]
    null_ts = [
        record(userId="2", ts=None, level=level) for level in (None, "paid", "paid")
    ]
    deliver(
        spark, tmp_path, lambda df: users.upsert_users(df, root), older + tied + null_ts
    )
    users_df = users.CURRENT_USERS.at(spark, root).read()
    expected = [(1, "free", 500, 502), (2, "paid", None, 3)]
    assert_same_rows(
        users_df.select("user_id", "level", "last_ts", "event_count"), expected
    )
    assert sum(sizes) == 7
