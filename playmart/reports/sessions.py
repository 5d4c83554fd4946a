"""Reports on app sessions and the play sequences within them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions import clock
from playmart.functions.numbers import is_positive
from playmart.operators.cooccurrence import most_similar_items
from playmart.operators.frames import filter_not_null
from playmart.operators.pagerank import page_rank
from playmart.operators.ranking import top_per_group
from playmart.operators.timeline import Timeline
from playmart.plans.events import SESSION_KEY, is_play
from playmart.plans.sessions import artist_flow, successions
from playmart.plans.tracks import TRACK_KEY
from playmart.sources.scratch import materialize

QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}

# The rank error of an approximate quantile is at most the row count divided by this value.
QUANTILE_ACCURACY = 4_000


def session_summary(events: DataFrame) -> DataFrame:
    """Return one row per session with its time range, counts, and entry and exit pages."""
    page_event = F.struct("ts", "item_in_session", "page")
    return (
        filter_not_null(events, *SESSION_KEY, "ts")
        .groupBy(*SESSION_KEY)
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            F.count("*").alias("event_count"),
            F.count_if(is_play()).alias("plays"),
            F.count_distinct(F.when(is_play(), F.col("artist"))).alias("artists"),
            F.min(page_event)["page"].alias("entry_page"),
            F.max(page_event)["page"].alias("exit_page"),
        )
    )


def session_duration_quantiles(events: DataFrame) -> DataFrame:
    """Compute approximate median and tail quantiles of session duration by start month."""
    sessions = (
        filter_not_null(events, *SESSION_KEY, "ts")
        .groupBy(*SESSION_KEY)
        .agg(
            F.min("event_time").alias("start"),
            (F.max("ts") - F.min("ts")).alias("duration"),
        )
    )
    quantiles = F.percentile_approx(
        "duration", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return sessions.groupBy(*clock.year_month("start")).agg(
        F.count("*").alias("sessions"),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def song_transitions(plays: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each track's most frequent next tracks with their transition probabilities."""
    track_cols = ["artist", "song"]
    next_track_cols = ["next_artist", "next_song"]
    transitions = filter_not_null(successions(plays, *track_cols), "next")
    counts = transitions.groupBy(*track_cols, "next.artist", "next.song").count()
    counts = materialize(
        counts.toDF(*track_cols, *next_track_cols, "transitions"), "transitions"
    )
    totals = counts.groupBy(*track_cols).agg(F.sum("transitions").alias("total"))
    ranked = top_per_group(
        counts, track_cols, [F.desc("transitions"), *next_track_cols], top_n
    )
    probability = (F.col("transitions") / F.col("total")).alias("probability")
    return ranked.join(totals, track_cols).select(
        *track_cols, "position", *next_track_cols, "transitions", probability
    )


def song_skip_rates(plays: DataFrame, skip_threshold: float = 0.5) -> DataFrame:
    """Compute the skip rate of each track.

    A play is a skip if the next play starts before the ``skip_threshold`` fraction of its length.
    The last play of a session has no successor and is excluded. Plays with missing track details
    still mark the end of the previous play.
    """
    distinct_plays = (
        filter_not_null(plays, *SESSION_KEY, "ts")
        .select(*SESSION_KEY, "ts", *TRACK_KEY)
        .distinct()
    )
    with_next_ts = Timeline(keys=SESSION_KEY).with_next_time(distinct_plays, "next_ts")
    is_skip = (F.col("next_ts") - F.col("ts")) / 1000 < F.col("length") * skip_threshold
    return (
        filter_not_null(with_next_ts, "next_ts", "artist", "song")
        .filter(is_positive("length"))
        .groupBy("artist", "song")
        .agg(F.count("*").alias("judged_plays"), F.count_if(is_skip).alias("skips"))
        .withColumn("skip_rate", F.col("skips") / F.col("judged_plays"))
    )


def related_artists(plays: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each artist's most similar artists by co-occurrence in at least two sessions."""
    pairs = filter_not_null(plays, *SESSION_KEY, "artist").select(
        F.struct(*SESSION_KEY), "artist"
    )
    related = most_similar_items(pairs.toDF("group", "item"), top_n)
    return related.toDF(
        "artist", "position", "related_artist", "shared_sessions", "similarity"
    )


def artist_flow_rank(plays: DataFrame, iterations: int = 20) -> DataFrame:
    """Rank artists by weighted PageRank over artist-to-artist transitions within sessions."""
    flow = materialize(artist_flow(plays), "artist-flow")
    edges = filter_not_null(flow, "dst")
    scores = page_rank(flow.select("src").distinct(), edges, iterations)
    in_weights = edges.groupBy(F.col("dst").alias("node")).agg(
        F.sum("weight").alias("in_weight")
    )
    ranked = scores.join(in_weights, "node", "left").fillna(0, ["in_weight"])
    return ranked.withColumnRenamed("node", "artist")
