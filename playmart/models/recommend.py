"""Recommend songs that are popular in a user's taste cluster and that the user hasn't played."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.models.tastes import NUM_TASTE_CLUSTERS, fit_taste_clusters
from playmart.operators.frames import filter_not_null
from playmart.operators.joins import balanced_join
from playmart.operators.ranking import (
    with_global_row_number,
    replicate_rows,
    top_per_group,
)
from playmart.plans.tracks import match_tracks
from playmart.sources.scratch import materialize

# Smoothing prior: song scores are computed as if each cluster had this many extra average users.
_PRIOR_USERS = 5

# The single cluster that contains every user in the popularity baseline.
_GLOBAL_CLUSTER_ID = -1


class Recommendations(NamedTuple):
    """``songs`` has (user_id, position, song_id, score); ``quality`` has hit counts per method."""

    songs: DataFrame
    quality: DataFrame


def recommend_songs(
    plays: DataFrame,
    catalog: DataFrame,
    train_before: int,
    size: int = 10,
    num_clusters: int = NUM_TASTE_CLUSTERS,
) -> Recommendations:
    """Train on plays with ``ts`` before ``train_before`` and evaluate on the remaining plays.

    A hit is a recommended song that the user plays in the test period. The model is compared with
    a popularity baseline, which is the same model with a single cluster.
    """
    matched_plays = match_tracks(filter_not_null(plays, "ts", "user_id"), catalog)
    is_training = (F.col("ts") < train_before).alias("is_training")
    listens = matched_plays.select(
        "user_id", "song_id", "artist", is_training
    ).distinct()
    listens = materialize(listens, "listens")
    training = listens.filter("is_training")
    history = materialize(training.select("user_id", "song_id").distinct(), "heard")

    user_clusters = fit_taste_clusters(
        training.select("user_id", "artist").distinct(), num_clusters
    )
    global_cluster = user_clusters.withColumn("taste", F.lit(_GLOBAL_CLUSTER_ID))
    recommendations = recommend_unheard_songs(
        history, user_clusters.union(global_cluster), size
    )

    is_model = F.col("taste") != _GLOBAL_CLUSTER_ID
    holdout = (
        listens.filter(~F.col("is_training")).select("user_id", "song_id").distinct()
    )
    quality = (
        recommendations.join(
            holdout.withColumn("hit", F.lit(True)), ["user_id", "song_id"], "left"
        )
        .groupBy(F.when(is_model, "model").otherwise("popularity").alias("method"))
        .agg(
            F.count_if(F.col("position") == 1).alias("users"),
            F.count("*").alias("recommendations"),
            F.count("hit").alias("hits"),
        )
    )
    return Recommendations(recommendations.filter(is_model).drop("taste"), quality)


def recommend_unheard_songs(
    history: DataFrame, users: DataFrame, size: int
) -> DataFrame:
    """Return the cluster's top ``size`` unheard songs for each (user_id, taste).

    A user who has played n songs only needs the cluster's top n + ``size`` as candidates, so the
    candidate set scales with listening history rather than with users times songs. Rankings are
    truncated at the maximum depth that any user needs.
    """
    clustered_history = balanced_join(history, users, "user_id")
    rankings = _rank_songs_by_cluster(
        clustered_history, dict(users.groupBy("taste").count().collect())
    )
    depths = clustered_history.groupBy("user_id", "taste").agg(
        (F.count("*") + size).alias("depth")
    )
    depths = materialize(depths, "depths")
    (max_depth,) = depths.agg(F.max("depth")).first()
    rankings = materialize(
        rankings.filter(F.col("place") <= (max_depth or 0)), "charts"
    )
    candidate_ranks = materialize(replicate_rows(depths, "depth", "place"), "places")
    unheard = balanced_join(candidate_ranks, rankings, ["taste", "place"]).join(
        history, ["user_id", "song_id"], "left_anti"
    )
    top_songs = top_per_group(unheard, ["user_id", "taste"], ["place"], size)
    return materialize(
        top_songs.select("user_id", "taste", "position", "song_id", "score"), "lists"
    )


def _rank_songs_by_cluster(
    clustered_history: DataFrame, cluster_sizes: dict[int, int]
) -> DataFrame:
    """Rank songs per cluster (``place``) by ``score``, the smoothed share of users who played them."""
    global_share = F.count("*") / max(sum(cluster_sizes.values()), 1)
    scores = [
        F.struct(
            F.lit(cluster),
            (F.count_if(F.col("taste") == cluster) + _PRIOR_USERS * global_share)
            / (num_users + _PRIOR_USERS),
        )
        for cluster, num_users in cluster_sizes.items()
    ]
    cluster_scores = F.array(*scores).cast("array<struct<taste: int, score: double>>")
    songs = materialize(
        clustered_history.groupBy("song_id").agg(cluster_scores.alias("scores")),
        "scores",
    )
    song_scores = songs.select("song_id", F.inline("scores"))
    # Every cluster ranks the same number of songs, so ranks can be derived from a global row number.
    numbered = with_global_row_number(
        song_scores, ["taste", F.desc("score"), "song_id"], "number"
    )
    rank = (F.col("number") - 1) % max(songs.count(), 1) + 1
    return numbered.select(*song_scores.columns, rank.alias("place"))
