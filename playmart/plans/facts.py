"""The star's fact tables.

``songplay`` joins plays to the catalog by artist name alone. A play therefore gives one row for
every catalog record of its artist, and none if the artist is unlisted: its rows aren't a count
of plays. ``plays_by_track`` is the fact with exactly one row per play.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions import ColumnOrName, clock
from playmart.functions.keys import fingerprint_hex, surrogate_id
from playmart.functions.numbers import try_cast_int
from playmart.operators.frames import (
    fits_broadcast,
    union_with_labels,
    filter_not_null,
    rebalance,
)
from playmart.operators.joins import balanced_join, with_group_total
from playmart.operators.ranking import replicate_rows
from playmart.plans.events import SESSION_KEY
from playmart.plans.history import with_level_version
from playmart.plans.tracks import TRACK_KEY, match_tracks
from playmart.sources.scratch import materialize

FACT_COLUMNS = (
    "start_time",
    "user_id",
    "level",
    "song_id",
    "artist_id",
    "session_id",
    "location",
    "user_agent",
    "year",
    "month",
)

# What tells one songplay row from another, apart from exact copies.
NATURAL_KEY = ("ts", "user_id", "session_id", "item_in_session", "song_id", "artist_id")


def build_artist_lookup(catalog: DataFrame) -> DataFrame:
    """Every catalog record with a name as (artist, song_id, artist_id). Repeats stay."""
    named = filter_not_null(catalog, "artist_name")
    return named.select(F.col("artist_name").alias("artist"), "song_id", "artist_id")


def get_matched_artists(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """The distinct ``artist`` names that give fact rows: those both played and listed."""
    listed = build_artist_lookup(catalog).select("artist").distinct()
    return plays.select("artist").distinct().join(listed, "artist")


def join_by_artist(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Pair each play with the ``song_id`` and ``artist_id`` of every record of its artist."""
    named = filter_not_null(plays, "artist")
    credits = build_artist_lookup(catalog)
    return balanced_join(
        named, credits, "artist", spread_by=["event_time"], many_to_many=True, wide=True
    )


def songplay(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """The songplay fact. ``songplay_id`` is unique and positive, but differs between runs."""
    pairs = join_by_artist(_select_fact_columns(plays, "artist", "event_time"), catalog)
    return pairs.select(surrogate_id().alias("songplay_id"), *FACT_COLUMNS)


def build_songplay_fact(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """The songplay fact, ready for a stored table to write in place and give ids to.

    With a small catalog the plays are shuffled once, before the join multiplies them: regrouping
    them by hour gathers late plays into their month's files, and spreads even a single delivery
    over many tasks. A large catalog makes the join deal them out by artist, so the fact has to be
    regrouped afterwards, or every task would write a file into every month.
    """
    if not fits_broadcast(build_artist_lookup(catalog)):
        return rebalance(songplay(plays, catalog).drop("songplay_id"), "year", "month")
    hours = plays.withColumn("hour", clock.truncate_timestamp("event_time", clock.HOUR))
    return songplay(rebalance(hours, "hour"), catalog).drop("songplay_id")


def count_songplay_rows(
    plays: DataFrame,
    catalog: DataFrame,
    play_keys: Sequence[ColumnOrName] = (),
    catalog_keys: Sequence[str] = (),
) -> DataFrame:
    """The ``fact_rows`` per artist name and further keys, by multiplying counts, not rows."""
    played = plays.groupBy("artist", *play_keys).agg(F.count("*").alias("plays"))
    listed = build_artist_lookup(catalog).groupBy("artist", *catalog_keys).count()
    pairs = balanced_join(played, listed, "artist", many_to_many=bool(catalog_keys))
    return pairs.withColumn("fact_rows", F.col("plays") * F.col("count")).drop(
        "plays", "count"
    )


def count_songplays_by_key(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """The ``fact_rows`` under each ``id`` of the three ``key`` columns, in parts that add up."""
    by_song = count_songplay_rows(plays, catalog, catalog_keys=["song_id", "artist_id"])
    by_user = count_songplay_rows(plays, catalog, ["user_id"])
    parts = {
        key: sizes.select(F.col(key).cast("string").alias("id"), "fact_rows")
        for key, sizes in (
            ("song_id", by_song),
            ("artist_id", by_song),
            ("user_id", by_user),
        )
    }
    return union_with_labels("key", parts)


def plays_by_track(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per play with the song really played, or null ids if the catalog lacks it.

    The track's own columns are kept at the end, so that a later catalog can still match it.
    """
    matched = match_tracks(
        _select_fact_columns(plays, "ts", *TRACK_KEY), catalog, "left"
    )
    return matched.select("ts", *FACT_COLUMNS, *TRACK_KEY)


def with_dimension_keys(
    plays: DataFrame, catalog: DataFrame, level_periods: DataFrame
) -> DataFrame:
    """One row per play with keys that each find at most one dimension row.

    ``event_time`` joins to the keyed time dimension, ``user_id`` with ``level_version`` to the
    level history, and the two ids to the current songs and the resolved artists.
    """
    narrow = plays.select("ts", "event_time", *SESSION_KEY, *TRACK_KEY)
    return match_tracks(
        with_level_version(narrow, level_periods), catalog, "left"
    ).select(
        "event_time",
        "user_id",
        "level_version",
        "song_id",
        "artist_id",
        "session_id",
        "length",
    )


def build_songplays_with_stable_keys(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """The songplay rows under a ``play_key`` that reruns and added data never change.

    The key is a hash of the natural key and ``copy_no``, which numbers identical rows. As
    copies are interchangeable, they are counted on both sides of the join and unrolled after it.
    Only songs that are credited to several names can get equal keys from different plays, so only
    their rows are shuffled once the join has multiplied them.
    """
    play_key = NATURAL_KEY[:-2]
    song_key = NATURAL_KEY[-2:]
    played = plays.groupBy("artist", *play_key).agg(F.count("*").alias("plays"))
    credits = build_artist_lookup(catalog).groupBy("artist", *song_key).count()
    credits = credits.withColumns({"song": F.xxhash64(*song_key), "one": F.lit(1)})
    credits = materialize(
        with_group_total(credits, ["song"], "one", "names"), "credits"
    )
    pairs = balanced_join(
        played, credits, "artist", spread_by=["ts"], many_to_many=True
    )
    pairs = pairs.select(
        *NATURAL_KEY, (F.col("plays") * F.col("count")).alias("count"), "names"
    )
    shared = pairs.filter("names > 1").groupBy(*NATURAL_KEY).agg(F.sum("count"))
    copies = pairs.filter("names = 1").drop("names").union(shared)
    rows = replicate_rows(copies, "count", "copy_no")
    return rows.select(fingerprint_hex(*NATURAL_KEY, "copy_no").alias("play_key"), "*")


def _select_fact_columns(plays: DataFrame, *kept: str) -> DataFrame:
    """The play's own fact columns.

    Generated code evaluates a plain projection lazily, which behind a join means once per match.
    Passing the derived columns through a one-row generator computes them once per play.
    """
    derived = F.struct(
        clock.time_of_day("event_time").alias("start_time"),
        "user_id",
        try_cast_int("session_id").alias("session_id"),
        *clock.year_month("event_time"),
    )
    return plays.select(
        *kept, "level", "location", "user_agent", F.inline(F.array(derived))
    )
