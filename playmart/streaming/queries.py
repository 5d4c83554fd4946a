"""Named queries that replay the log through a streaming job and return its output table."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.dataset import ACTIVITY_DIR, CATALOG_DIR, Dataset
from playmart.jobs.deliveries import DELIVERED_SONGPLAY
from playmart.plans.events import to_events, to_plays
from playmart.sources import json_files, line_archive, paths
from playmart.sources.scratch import scratch_folder, staged
from playmart.streaming import counts, ingest, sessions, users
from playmart.streaming.replay import NUM_DELIVERIES, run_available_now, replay


def stream_load_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the JSON log files and return the songplay fact table.

    The table has the same rows as after a batch load, but is updated with every micro-batch.
    """
    dataset = Dataset(spark, data_dir)
    root = scratch_folder(spark, "star")
    input_root = dataset.land_files(CATALOG_DIR)
    file_count = line_archive.unpack(
        dataset.activity_lines, paths.join(input_root, ACTIVITY_DIR)
    )
    activity = json_files.stream_activity(
        spark,
        input_root,
        ACTIVITY_DIR,
        files_per_batch=ceil(file_count / NUM_DELIVERIES),
    )
    with staged(
        json_files.read_catalog(spark, input_root, CATALOG_DIR), "catalog"
    ) as catalog:
        run_available_now(ingest.load_activity(to_events(activity), catalog, root))
    return DELIVERED_SONGPLAY.at(spark, root).read_or_empty().drop("delivery")


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log and return deduplicated event counts per day and page.

    The app resends records, sometimes weeks later, which would otherwise inflate the counts.
    """
    log = Dataset(spark, data_dir).activity_log
    root = scratch_folder(spark, "live")
    replay(log, lambda activity: ingest.deduplicate(activity, root))
    unique_events = ingest.UNIQUE_EVENTS.at(spark, root).read_or_empty()
    return unique_events.groupBy("event_date", "page").agg(
        F.count("*").alias("event_count")
    )


def stream_users_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log and return each user's current attributes."""
    log = Dataset(spark, data_dir).activity_log
    root = scratch_folder(spark, "live")
    replay(log, lambda activity: users.upsert_users(to_events(activity), root))
    return users.CURRENT_USERS.at(spark, root).read().drop("item_in_session")


def stream_hourly_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log and return play counts and listening time per hour and level."""
    log = Dataset(spark, data_dir).activity_log
    root = scratch_folder(spark, "live")
    replay(
        log,
        lambda activity: counts.count_hourly_plays(_activity_to_plays(activity), root),
    )
    return counts.HOURLY_PLAYS.at(spark, root).read()


def stream_trending_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log and return the top ten songs in each 24-hour sliding window."""
    dataset = Dataset(spark, data_dir)
    root = scratch_folder(spark, "live")
    log = dataset.activity_log
    catalog = dataset.catalog
    replay(
        log,
        lambda activity: counts.rank_trending_songs(
            _activity_to_plays(activity), catalog, root
        ),
    )
    return counts.TRENDING_SONGS.at(spark, root).read_or_empty().drop("day")


def stream_listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log and return each user's listening sessions."""
    log = Dataset(spark, data_dir).activity_log
    root = scratch_folder(spark, "live")
    replay(
        log,
        lambda activity: sessions.sessionize_plays(_activity_to_plays(activity), root),
    )
    return sessions.read_sessions(spark, root)


def _activity_to_plays(activity: DataFrame) -> DataFrame:
    return to_plays(to_events(activity))
