"""Transform raw activity records into events and plays, the inputs to all other plans."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart import schemas
from playmart.functions import clock
from playmart.functions.keys import fingerprint
from playmart.functions.numbers import try_cast_int, parse_int

# The pages that the app logs when a track starts and when the paid plan is offered.
PLAY_PAGE = "NextSong"
UPGRADE_PAGE = "Upgrade"

# Subscription levels.
FREE = "free"
PAID = "paid"

# The app reuses session ids, even across users, so a session needs a composite key.
SESSION_KEY = ("user_id", "session_id")

# Columns stored as 32-bit integers in the star schema.
DOWNCAST_COLUMNS = ("item_in_session", "session_id", "status")


def to_events(activity: DataFrame, source_zone: str = clock.SOURCE_ZONE) -> DataFrame:
    """Map each activity record to an event with snake_case columns, ``event_time`` and ``user_id``.

    ``ts`` and the 64-bit columns keep their raw values, so nothing is lost for analysis. The
    ``source_file`` column is passed through if present.
    """
    return activity.select(
        "ts",
        clock.event_time("ts", source_zone).alias("event_time"),
        "page",
        parse_int("userId").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
        F.col("itemInSession").alias("item_in_session"),
        F.col("sessionId").alias("session_id"),
        "status",
        "artist",
        "location",
        F.col("userAgent").alias("user_agent"),
        "song",
        "length",
        *{"source_file"}.intersection(activity.columns),
    )


def normalize(events: DataFrame) -> DataFrame:
    """Downcast to the star schema's 32-bit integers (null on overflow) and drop the raw ``ts``."""
    return events.withColumns(
        {name: try_cast_int(name) for name in DOWNCAST_COLUMNS}
    ).drop("ts")


def is_play(page: str = PLAY_PAGE) -> Column:
    """Return whether a record or event is a play. The page match is case- and whitespace-sensitive."""
    return F.col("page") == page


def to_plays(events: DataFrame, page: str = PLAY_PAGE) -> DataFrame:
    """Filter events to song plays."""
    return events.filter(is_play(page))


def record_key() -> Column:
    """Return a deduplication key that hashes all columns of an activity record.

    The log has no event id, so redelivered records can only be identified by content. Comparing
    hashes shuffles far less data than comparing full records.
    """
    return fingerprint(*schemas.ACTIVITY.names)
