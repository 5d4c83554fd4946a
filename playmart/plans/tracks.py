"""Join plays to the catalog on the track key: exact artist name, title and length."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.frames import filter_not_null
from playmart.operators.joins import balanced_join

TRACK_KEY = ("artist", "song", "length")

_CATALOG_TRACK_KEY = ("artist_name", "title", "duration")


def rename_track_columns(catalog: DataFrame) -> DataFrame:
    """Rename the catalog's artist name, title and duration columns to match the log."""
    return catalog.withColumnsRenamed(dict(zip(_CATALOG_TRACK_KEY, TRACK_KEY)))


def track_index(catalog: DataFrame) -> DataFrame:
    """Return one row per track: its smallest ``song_id`` and that song's smallest ``artist_id``."""
    sort_key = F.struct(
        "song_id", F.col("artist_id").isNull().alias("lacks_artist"), "artist_id"
    )
    valid_tracks = filter_not_null(rename_track_columns(catalog), "song_id", *TRACK_KEY)
    deduplicated = valid_tracks.groupBy(*TRACK_KEY).agg(F.min(sort_key).alias("choice"))
    return deduplicated.select(*TRACK_KEY, "choice.song_id", "choice.artist_id")


def match_tracks(plays: DataFrame, catalog: DataFrame, how: str = "inner") -> DataFrame:
    """Add ``song_id`` and ``artist_id`` to plays without fanning out rows.

    An inner join drops plays with no catalog match; a left join keeps them with null ids.
    """
    return look_up_tracks(plays, track_index(catalog), how)


def look_up_tracks(
    plays: DataFrame, track_lookup: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join plays to a precomputed lookup table with one row per track."""
    return balanced_join(plays, track_lookup, TRACK_KEY, how, spread_by=["ts"])


def count_by_track(plays: DataFrame, catalog: DataFrame, *periods: Column) -> DataFrame:
    """Count ``plays`` per catalog track and optional calendar periods, including the track's ids.

    Aggregating before the join leaves one row per track and period, which avoids key skew.
    """
    play_counts = plays.groupBy(*TRACK_KEY, *periods).agg(F.count("*").alias("plays"))
    return play_counts.join(track_index(catalog), list(TRACK_KEY))


def has_valid_coordinates() -> Column:
    """Return whether a catalog record's artist longitude and latitude are within valid ranges."""
    return F.col("artist_longitude").between(-180, 180) & F.col(
        "artist_latitude"
    ).between(-90, 90)
