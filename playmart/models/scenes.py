"""Detect communities of artists played together, as a proxy for genres, which the catalog lacks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.communities import louvain
from playmart.operators.frames import filter_not_null
from playmart.operators.joins import balanced_join
from playmart.plans.sessions import artist_flow
from playmart.reports.measures import play_count
from playmart.sources.scratch import materialize


def artist_communities(plays: DataFrame, seed: int = 0) -> DataFrame:
    """Return the play count, community and community size of each played artist.

    Edges connect artists played consecutively in a session, so the graph is never larger than the
    play log, regardless of session length. Each community is named after its most played artist;
    an artist with no edges forms a singleton community.
    """
    transitions = materialize(artist_flow(plays), "artist-flow")
    labels = louvain(filter_not_null(transitions, "dst"), seed=seed).toDF(
        "artist", "label"
    )
    artists = (
        filter_not_null(plays, "artist")
        .groupBy("artist")
        .agg(play_count())
        .join(labels, "artist", "left")
        .withColumn("label", F.coalesce("label", "artist"))
    )
    artists = materialize(artists, "scenes")
    top_artist = F.min(F.struct((-F.col("plays")).alias("rank"), "artist"))["artist"]
    communities = artists.groupBy("label").agg(
        top_artist.alias("community"), F.count("*").alias("community_size")
    )
    joined = balanced_join(artists, communities, "label")
    return joined.select("artist", "community", "community_size", "plays")
