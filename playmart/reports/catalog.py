"""Catalog reports: plays by release decade, plays by artist origin, and unplayed songs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.numbers import floor_div
from playmart.operators.frames import filter_not_null
from playmart.operators.joins import balanced_join
from playmart.plans.tracks import (
    TRACK_KEY,
    has_valid_coordinates,
    look_up_tracks,
    track_index,
    rename_track_columns,
)
from playmart.reports.measures import listener_count, play_count
from playmart.sources.scratch import materialize


def audience_by_release_decade(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count plays, songs and listeners by release decade, gender and subscription level.

    Uses each song's earliest known year; the catalog stores unknown years as 0. Decades are
    joined to the track index first, so the plays are joined only once.
    """
    decades = (
        filter_not_null(catalog, "song_id")
        .filter(F.col("year") > 0)
        .groupBy("song_id")
        .agg((floor_div(F.min("year"), 10) * 10).alias("decade"))
    )
    tracks = balanced_join(
        track_index(catalog).drop("artist_id"), decades, "song_id", "left"
    )
    return (
        look_up_tracks(plays, materialize(tracks, "track-decades"))
        .groupBy("decade", "gender", "level")
        .agg(play_count(), F.count_distinct("song_id").alias("songs"), listener_count())
    )


def plays_by_artist_origin(
    plays: DataFrame, catalog: DataFrame, cell_degrees: int = 10
) -> DataFrame:
    """Count plays and artists per origin grid cell; missing or invalid coordinates map to null."""
    coordinates = F.when(
        has_valid_coordinates(), F.struct("artist_latitude", "artist_longitude")
    )
    origins = (
        rename_track_columns(catalog)
        .groupBy(*TRACK_KEY)
        .agg(F.min(coordinates).alias("origin"))
    )

    def snap_to_grid(axis: str) -> Column:
        lower_bound = (
            F.floor(F.col(f"origin.artist_{axis}") / cell_degrees) * cell_degrees
        )
        return lower_bound.cast("int").alias(f"cell_{axis}")

    return (
        plays.groupBy(*TRACK_KEY)
        .count()
        .join(origins, list(TRACK_KEY))
        .groupBy(snap_to_grid("latitude"), snap_to_grid("longitude"))
        .agg(F.sum("count").alias("plays"), F.count_distinct("artist").alias("artists"))
    )


def unplayed_songs(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return songs with no plays, flagging whether their artist has any plays."""
    records = filter_not_null(rename_track_columns(catalog), "song_id").select(
        "song_id", "artist_id", *TRACK_KEY
    )
    for flag_col, join_keys in (
        ("track_played", TRACK_KEY),
        ("artist_played", ("artist",)),
    ):
        played_keys = (
            plays.select(*join_keys).distinct().withColumn(flag_col, F.lit(True))
        )
        records = balanced_join(records, played_keys, join_keys, "left")
    songs = records.groupBy("song_id").agg(
        F.min("song").alias("title"),
        F.min("artist_id").alias("artist_id"),
        (F.count("artist_played") > 0).alias("artist_played"),
        F.count("track_played").alias("played_records"),
    )
    return songs.filter(F.col("played_records") == 0).drop("played_records")
