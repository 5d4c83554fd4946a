"""Cluster listeners by taste using a mixture model over the artists they have played."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.keys import hash_bucket
from playmart.operators.joins import balanced_join
from playmart.sources.scratch import Workspace, materialize

NUM_TASTE_CLUSTERS = 16

# Training stops when an iteration's log-likelihood gain is at most this fraction of the total gain.
TOLERANCE = 0.02

# Weight of the global artist popularity prior, relative to the data in an average-sized cluster.
_SMOOTHING = 0.2


def fit_taste_clusters(
    user_artists: DataFrame,
    num_clusters: int = NUM_TASTE_CLUSTERS,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Assign each user a zero-based ``taste`` cluster, given distinct (user_id, artist) rows.

    Each cluster is a distribution over artists, fitted by hard EM. Starting from hash buckets,
    each iteration estimates the distributions and reassigns users to their most likely cluster,
    until the log-likelihood converges. Some clusters may end up empty.
    """
    with Workspace(user_artists.sparkSession, "tastes") as workspace:
        user_artists = workspace.store(user_artists)
        users = user_artists.groupBy("user_id").agg(F.count("*").alias("artists"))
        users = users.withColumn("taste", hash_bucket("user_id", num_clusters))
        scores: list[float] = []
        while len(scores) < 2 or scores[-1] - scores[-2] > tolerance * (
            scores[-1] - scores[0]
        ):
            reassigned = _assign_clusters(
                users,
                _compute_log_likelihoods(user_artists, users, num_clusters),
                num_clusters,
            )
            users = workspace.store(reassigned, replacing=users)
            scores.append(users.agg(F.sum("fit")).first()[0] or 0.0)
        return materialize(users.select("user_id", "taste"), "tastes")


def _compute_log_likelihoods(
    user_artists: DataFrame, users: DataFrame, num_clusters: int
) -> DataFrame:
    """Sum the log weights of each user's artists into two arrays indexed by cluster.

    ``as_guest`` uses the full counts and ``as_member`` uses leave-one-out counts. Without that
    correction, artists played by only one user would keep that user in their initial cluster.
    """
    cluster_counts = F.array(
        *(F.count_if(F.col("taste") == cluster) for cluster in range(num_clusters))
    )
    weights = (
        balanced_join(user_artists, users, "user_id")
        .groupBy("artist")
        .agg(
            cluster_counts.alias("fans"),
            (F.count("*") * _SMOOTHING / num_clusters).alias("prior"),
        )
        .select(
            "artist",
            F.transform("fans", lambda n: F.log(n + F.col("prior"))).alias("as_guest"),
            F.transform("fans", lambda n: F.log(n - 1 + F.col("prior"))).alias(
                "as_member"
            ),
        )
    )
    sums = [
        F.array(
            *(F.sum(F.col(column)[cluster]) for cluster in range(num_clusters))
        ).alias(column)
        for column in ("as_guest", "as_member")
    ]
    return balanced_join(user_artists, weights, "artist").groupBy("user_id").agg(*sums)


def _assign_clusters(
    users: DataFrame, log_weights: DataFrame, num_clusters: int
) -> DataFrame:
    cluster_totals = dict(users.groupBy("taste").sum("artists").collect())
    prior = sum(cluster_totals.values()) * _SMOOTHING / num_clusters
    normalizers = F.lit(
        [cluster_totals.get(cluster, 0) + prior for cluster in range(num_clusters)]
    )
    num_artists = F.col("artists")

    def log_likelihood(normalizer: Column, cluster: Column) -> Column:
        member_score = F.col("as_member")[cluster] - num_artists * F.log(
            normalizer - num_artists
        )
        non_member_score = F.col("as_guest")[cluster] - num_artists * F.log(normalizer)
        # Round so that floating-point summation order can't break ties between clusters.
        return F.round(
            F.when(cluster == F.col("taste"), member_score).otherwise(non_member_score),
            6,
        )

    scored = users.join(log_weights, "user_id").withColumn(
        "fits", F.transform(normalizers, log_likelihood)
    )
    best_score = F.array_max("fits")
    best_cluster = F.array_position("fits", best_score) - 1
    return scored.select(
        "user_id",
        "artists",
        best_cluster.cast("int").alias("taste"),
        best_score.alias("fit"),
    )
