"""Named queries for the star schema tables and their intermediate transformations."""

from pyspark.sql import DataFrame, SparkSession

from playmart.dataset import Dataset
from playmart.functions import clock
from playmart.functions.keys import surrogate_id
from playmart.functions.numbers import try_cast_int, parse_int
from playmart.plans import dimensions, events, facts, history
from playmart.plans.tracks import TRACK_KEY


def normalize_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the full log to the star schema's column names, 32-bit integers and event time.

    Out-of-range ids and numbers become null instead of overflowing or failing the job.
    """
    return events.normalize(Dataset(spark, data_dir).events)


def dim_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the songs dimension.

    Exact duplicates are dropped, but conflicting records for a song are all kept.
    """
    return dimensions.songs(Dataset(spark, data_dir).catalog)


def dim_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the artists dimension.

    An id with several names or locations has a row for each; see ``dim_artists_resolved``.
    """
    return dimensions.artists(Dataset(spark, data_dir).catalog)


def dim_artists_resolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per artist id, resolving conflicts to the most frequent value."""
    return dimensions.resolve_artists(Dataset(spark, data_dir).catalog)


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the users dimension.

    Uses events from all pages. A change of name or level adds another row for the user.
    """
    return dimensions.users(Dataset(spark, data_dir).events)


def dim_users_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user with their latest name, gender and level."""
    return dimensions.get_latest_users(Dataset(spark, data_dir).events)


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's free and paid subscription periods.

    Unlike the users dimension, this records when each level change happened.
    """
    return history.build_level_history(Dataset(spark, data_dir).events)


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension.

    Covers every second with a play, including plays of tracks missing from the catalog.
    """
    return dimensions.time(Dataset(spark, data_dir).plays)


def dim_time_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension with a timestamp key and numeric fields.

    ``start_time`` has no date part, so only this variant joins a play to exactly one row.
    """
    return dimensions.build_keyed_time_dim(Dataset(spark, data_dir).plays)


def fact_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the songplay fact by joining each play to every catalog record of its artist.

    ``song_id`` identifies a song by the artist, not necessarily the one that was played.
    """
    dataset = Dataset(spark, data_dir)
    return facts.songplay(dataset.plays, dataset.catalog)


def fact_plays_by_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact with one row per play, matched to the track that was played.

    Use this table to count plays. Plays with no catalog match are kept with null ids.
    """
    dataset = Dataset(spark, data_dir)
    return facts.plays_by_track(dataset.plays, dataset.catalog).drop(*TRACK_KEY)


def fact_plays_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per play with foreign keys that each match at most one dimension row."""
    dataset = Dataset(spark, data_dir)
    return facts.with_dimension_keys(
        dataset.plays, dataset.catalog, history.build_level_history(dataset.events)
    )


def stable_fact_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return songplay rows with keys that are stable across reruns and added data.

    Unlike ``songplay_id``, these keys are safe for downstream systems to store.
    """
    dataset = Dataset(spark, data_dir)
    return facts.build_songplays_with_stable_keys(dataset.plays, dataset.catalog)


def rename_reorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log as events with star schema column names and order, keeping 64-bit values."""
    return Dataset(spark, data_dir).events


def filter_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the raw log to song plays."""
    return Dataset(spark, data_dir).activity_log.filter(events.is_play())


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the three catalog columns used by the songplay join."""
    return facts.build_artist_lookup(Dataset(spark, data_dir).catalog)


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicates from the catalog."""
    return Dataset(spark, data_dir).catalog.distinct()


def join_plays_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join plays to the catalog on artist name, returning the played song with each match."""
    dataset = Dataset(spark, data_dir)
    joined = facts.join_by_artist(dataset.plays, dataset.catalog)
    return joined.select("ts", "user_id", "artist", "song", "song_id", "artist_id")


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each play a unique positive ``play_id``."""
    plays = Dataset(spark, data_dir).plays
    return plays.select(
        surrogate_id().alias("play_id"), "ts", *events.SESSION_KEY, *TRACK_KEY
    )


def cast_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log's raw ids and numbers alongside their 32-bit integer casts."""
    return Dataset(spark, data_dir).activity_log.select(
        "userId",
        parse_int("userId").alias("user_id"),
        "sessionId",
        try_cast_int("sessionId").alias("session_id"),
        "itemInSession",
        try_cast_int("itemInSession").alias("item_in_session"),
        "status",
        try_cast_int("status").alias("status_code"),
    )


def epoch_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert epoch milliseconds to whole seconds and to a timestamp with no time zone shift."""
    return Dataset(spark, data_dir).activity_log.select(
        "ts",
        clock.epoch_seconds("ts").alias("epoch_seconds"),
        clock.event_time("ts", "UTC").alias("logged_time"),
    )


def shift_timezone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's logged time alongside its time in the warehouse time zone."""
    logged_time = clock.event_time("ts", "UTC").alias("logged_time")
    return Dataset(spark, data_dir).events.select("ts", logged_time, "event_time")


def format_time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each play's time of day, hour (12-hour clock) and day of month as strings."""
    return Dataset(spark, data_dir).plays.select("ts", *clock.text_fields("event_time"))


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ISO week, month, year and weekday of each play."""
    return Dataset(spark, data_dir).plays.select(
        "ts", *clock.calendar_fields("event_time")
    )
