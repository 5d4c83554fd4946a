"""Named queries for the listening reports."""

from pyspark.sql import DataFrame, SparkSession

from playmart.dataset import Dataset
from playmart.reports import catalog, charts, listeners, reach, sessions, traffic
from playmart.sources.scratch import scratch_folder


def top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most played songs.

    Plays are matched by track, since the artist join would attribute them to all the artist's songs.
    """
    data = Dataset(spark, data_dir)
    return charts.top_songs(data.plays, data.catalog)


def top_artists_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most played artists per month and subscription level."""
    return charts.top_artists_by_month(Dataset(spark, data_dir).plays)


def weekly_song_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly top 40 songs.

    Includes prior-week position and weeks on chart, to separate trending songs from lasting hits.
    """
    data = Dataset(spark, data_dir)
    return charts.weekly_song_chart(data.plays, data.catalog)


def top_songs_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most played songs per listener location.

    ``lift`` distinguishes local favourites from songs that are popular everywhere.
    """
    data = Dataset(spark, data_dir)
    return charts.top_songs_by_location(data.plays, data.catalog)


def audience_by_release_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays, songs and listeners by release decade and audience segment."""
    data = Dataset(spark, data_dir)
    return catalog.audience_by_release_decade(data.plays, data.catalog)


def plays_by_artist_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays by artist origin on a ten-degree latitude/longitude grid."""
    data = Dataset(spark, data_dir)
    return catalog.plays_by_artist_origin(data.plays, data.catalog)


def unplayed_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalog songs with no plays.

    Songs whose artist has other plays are the most likely to benefit from promotion.
    """
    data = Dataset(spark, data_dir)
    return catalog.unplayed_songs(data.plays, data.catalog)


def plays_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up plays, listeners and listening time by day, month and year, with a grand total."""
    return traffic.plays_calendar_rollup(Dataset(spark, data_dir).plays)


def listening_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate listening activity by weekday, hour and subscription level."""
    return traffic.listening_by_weekday_hour(Dataset(spark, data_dir).plays)


def plays_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly listening activity by device platform."""
    return traffic.plays_by_platform(Dataset(spark, data_dir).plays)


def peak_concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent plays per day.

    Required streaming capacity depends on peak concurrency rather than the daily total.
    """
    return traffic.peak_concurrent_plays(Dataset(spark, data_dir).plays)


def page_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request error rates per day and page."""
    return traffic.page_error_rates(Dataset(spark, data_dir).events)


def active_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, weekly and monthly active listeners, and first-time listeners."""
    return listeners.active_listeners(Dataset(spark, data_dir).plays)


def user_listening_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's play volume, artist count, top artist and longest daily streak."""
    return listeners.user_listening_profile(Dataset(spark, data_dir).plays)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention of first-time listeners.

    Tracking each cohort separately keeps new users from masking churn in earlier cohorts.
    """
    return listeners.cohort_retention(Dataset(spark, data_dir).plays)


def upgrade_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a per-user conversion funnel: first free play, upgrade page view, then paid play."""
    return listeners.upgrade_conversion(Dataset(spark, data_dir).events)


def approx_artist_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each artist's monthly and overall listeners from stored monthly sketches.

    Distinct counts are not additive, but sketches can be merged without rescanning the log.
    """
    table = reach.LISTENER_SKETCHES.at(spark, scratch_folder(spark, "reach"))
    table.overwrite(reach.build_monthly_sketches(Dataset(spark, data_dir).plays))
    return reach.artist_listeners(table.read())


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per app session.

    This is the basis for analysing session duration and entry and exit points.
    """
    return sessions.session_summary(Dataset(spark, data_dir).events)


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of session duration per month."""
    return sessions.session_duration_quantiles(Dataset(spark, data_dir).events)


def song_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent next tracks for each track.

    These are autoplay candidates based on observed listener behaviour.
    """
    return sessions.song_transitions(Dataset(spark, data_dir).plays)


def song_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the skip rate of each track.

    The log has no skip event, so a skip is inferred from how soon the next play starts.
    """
    return sessions.song_skip_rates(Dataset(spark, data_dir).plays)


def related_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's top ten related artists by session co-occurrence."""
    return sessions.related_artists(Dataset(spark, data_dir).plays)


def artist_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank artists by centrality in the artist transition graph.

    An artist ranks high when listeners transition to them from other high-ranking artists.
    """
    return sessions.artist_flow_rank(Dataset(spark, data_dir).plays)
