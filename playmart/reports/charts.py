"""Song and artist rankings. Ties are always broken by ascending id or name."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions import clock
from playmart.operators.frames import filter_not_null
from playmart.operators.joins import balanced_join
from playmart.operators.ranking import get_global_top_n, top_per_group
from playmart.plans.tracks import TRACK_KEY, count_by_track, match_tracks
from playmart.reports.measures import listener_count, play_count
from playmart.sources.scratch import materialize


def chart_order(tiebreak_col: str = "song_id") -> list[Column]:
    """Return the chart sort order: plays descending, then ``tiebreak_col`` ascending."""
    return [F.desc("plays"), F.asc(tiebreak_col)]


def top_songs(plays: DataFrame, catalog: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the most played songs, with the title and artist recorded in the play events.

    Ranking needs only a play count per track, so the expensive distinct listener count is
    computed for the top N songs only.
    """
    track_counts = materialize(count_by_track(plays, catalog), "track-counts")
    songs = track_counts.groupBy("song_id").agg(
        F.min("song").alias("title"),
        F.min("artist").alias("artist_name"),
        F.sum("plays").alias("plays"),
    )
    chart = get_global_top_n(songs, chart_order(), top_n)
    top_tracks = materialize(
        balanced_join(track_counts.drop("plays"), chart, "song_id"), "winners"
    )
    top_track_plays = balanced_join(
        plays.select(*TRACK_KEY, "user_id"), top_tracks, TRACK_KEY
    )
    with_listeners = top_track_plays.groupBy("position", *songs.columns).agg(
        listener_count()
    )
    return with_listeners.orderBy("position")


def top_artists_by_month(plays: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top artists per month and subscription level, with their share of its plays."""
    group_cols = ["year", "month", "level"]
    valid_plays = filter_not_null(plays, "ts", "level", "artist").select(
        *clock.year_month("event_time"), "level", "artist", "user_id"
    )
    artists = valid_plays.groupBy(*group_cols, "artist").agg(
        play_count(), listener_count()
    )
    totals = valid_plays.groupBy(*group_cols).count()
    chart = top_per_group(artists, group_cols, chart_order("artist"), top_n).join(
        totals, group_cols
    )
    share = (F.col("plays") / F.col("count")).alias("share")
    return chart.select(*group_cols, "position", "artist", "plays", "listeners", share)


def weekly_song_chart(
    plays: DataFrame, catalog: DataFrame, top_n: int = 40
) -> DataFrame:
    """Return the top songs per ISO week, with prior-week position and cumulative weeks on chart."""
    week = clock.week_start("event_time").alias("week_start")
    track_counts = count_by_track(filter_not_null(plays, "ts"), catalog, week)
    song_counts = track_counts.groupBy("week_start", "song_id").agg(
        F.sum("plays").alias("plays")
    )
    chart = top_per_group(song_counts, ["week_start"], chart_order(), top_n)
    song_window = Window.partitionBy("song_id").orderBy("week_start")
    charted_last_week = (
        F.datediff("week_start", F.lag("week_start").over(song_window)) == 7
    )
    return chart.select(
        "week_start",
        "position",
        "song_id",
        "plays",
        F.when(charted_last_week, F.lag("position").over(song_window)).alias(
            "previous_position"
        ),
        F.row_number().over(song_window).alias("weeks_on_chart"),
    )


def top_songs_by_location(
    plays: DataFrame, catalog: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the top songs per location. ``lift`` is local play share divided by overall share."""
    matched_plays = match_tracks(plays.filter(F.col("location") != ""), catalog)
    counts = materialize(
        matched_plays.groupBy("location", "song_id").agg(play_count()), "local-plays"
    )
    location_totals = counts.groupBy("location").agg(
        F.sum("plays").alias("location_plays")
    )
    song_totals = counts.groupBy("song_id").agg(F.sum("plays").alias("song_plays"))
    chart = top_per_group(counts, ["location"], chart_order(), top_n).join(
        location_totals, "location"
    )
    local_share = F.col("plays") / F.col("location_plays")
    overall_share = F.col("song_plays") / counts.agg(F.sum("plays")).scalar()
    return balanced_join(chart, song_totals, "song_id").select(
        "location",
        "position",
        "song_id",
        "plays",
        (local_share / overall_share).alias("lift"),
    )
