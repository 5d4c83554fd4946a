"""Dimension tables of the star schema.

``songs``, ``artists``, ``users`` and ``time`` only drop exact duplicates, so an id with
conflicting records has several rows. The other builders return one row per key, for joins that
must not fan out fact rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart import schemas
from playmart.functions import clock
from playmart.functions.text import filled
from playmart.operators.frames import filter_not_null
from playmart.plans.tracks import has_valid_coordinates

SONG_COLUMNS = ("song_id", "title", "artist_id", "year", "duration")
ARTIST_COLUMNS = (
    "artist_id",
    "artist_name",
    "artist_location",
    "artist_longitude",
    "artist_latitude",
)
USER_COLUMNS = ("user_id", "first_name", "last_name", "gender", "level")

# Sort columns that determine a user's latest event, in order of precedence.
USER_RECENCY_ORDER = (
    "last_ts",
    "item_in_session",
    "level",
    "last_name",
    "first_name",
    "gender",
)


def songs(catalog: DataFrame) -> DataFrame:
    """Return the distinct song records in the catalog."""
    return catalog.select(*SONG_COLUMNS).distinct()


def artists(catalog: DataFrame) -> DataFrame:
    """Return the distinct artist records in the catalog."""
    return catalog.select(*ARTIST_COLUMNS).distinct()


def users(events: DataFrame) -> DataFrame:
    """Return the distinct user records across all pages, including users with no plays."""
    return events.select(*USER_COLUMNS).distinct()


def time(plays: DataFrame) -> DataFrame:
    """Return calendar fields for every second with a play; null timestamps yield one all-null row.

    Timestamps are deduplicated before formatting, so only one value per row is shuffled.
    """
    timestamps = plays.select("event_time").distinct()
    return timestamps.select(
        *clock.text_fields("event_time"), *clock.calendar_fields("event_time")
    )


def build_keyed_time_dim(plays: DataFrame) -> DataFrame:
    """Build a time dimension keyed by ``event_time``, with numeric ``hour`` (0-23) and ``day``."""
    timestamps = (
        filter_not_null(plays, "ts", "event_time").select("event_time").distinct()
    )
    return timestamps.select(
        "event_time",
        clock.hour_of("event_time").alias("hour"),
        F.dayofmonth(clock.date_of("event_time")).alias("day"),
        *clock.calendar_fields("event_time"),
    )


def get_latest_users(events: DataFrame) -> DataFrame:
    """Return the name, gender, level and ``ts`` of the latest event for each non-null user id."""
    return merge_user_states(to_user_states(events)).select(*USER_COLUMNS, "last_ts")


def to_user_states(events: DataFrame) -> DataFrame:
    """Convert each event with a non-null user id to a state row for ``merge_user_states``."""
    user_events = filter_not_null(events, "user_id").withColumnRenamed("ts", "last_ts")
    return user_events.select(
        "user_id", *USER_RECENCY_ORDER, F.lit(1).cast("long").alias("event_count")
    )


def merge_user_states(states: DataFrame) -> DataFrame:
    """Aggregate states to one row per user, with the latest values and total ``event_count``.

    The merge is commutative and associative, so stored states can be updated incrementally.
    """
    merged = states.groupBy("user_id").agg(
        F.max(F.struct(*USER_RECENCY_ORDER)).alias("latest"),
        F.sum("event_count").alias("event_count"),
    )
    return merged.select("user_id", "latest.*", "event_count")


def resolve_artists(catalog: DataFrame) -> DataFrame:
    """Return one row per artist id with its most frequent name, location and coordinates.

    Exact duplicates count once. Empty strings and out-of-range coordinates are ignored, and
    ties resolve to the smallest value.
    """
    records = (
        catalog.filter(F.col("artist_id") != "")
        .select(*schemas.CATALOG.names)
        .distinct()
    )
    coordinates = F.when(
        has_valid_coordinates(), F.struct("artist_longitude", "artist_latitude")
    )
    candidates = records.select(
        "artist_id",
        filled("artist_name").alias("name"),
        filled("artist_location").alias("location"),
        coordinates.alias("position"),
        "song_id",
    )
    attributes = candidates.columns[1:]
    # Each grouping set counts the values of one attribute and leaves the others null.
    value_counts = candidates.groupingSets(
        [["artist_id", attribute] for attribute in attributes], "artist_id", *attributes
    ).count()

    def get_most_frequent(attribute: str) -> Column:
        ranked = F.struct(
            (-F.col("count")).alias("rank"), F.col(attribute).alias("value")
        )
        return F.min(F.when(F.col(attribute).isNotNull(), ranked))["value"]

    resolved = value_counts.groupBy("artist_id").agg(
        get_most_frequent("name").alias("artist_name"),
        get_most_frequent("location").alias("artist_location"),
        get_most_frequent("position").alias("position"),
        F.count("song_id").alias("song_count"),
    )
    return resolved.select(*ARTIST_COLUMNS[:3], "position.*", "song_count")
