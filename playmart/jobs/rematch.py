"""Maintain a fact table with one row per play, rematched against late-arriving catalog records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.plans import facts, star
from playmart.plans.tracks import match_tracks
from playmart.schemas import BIGINT, BOOLEAN, DOUBLE, STRING, struct_of
from playmart.sources.tables import TableLayout, WriteDistribution
from playmart.sources.updates import PartitionUpdate, update_partitions

TRACK_PLAYS = TableLayout(
    "track_plays",
    struct_of(
        star.FACT_FIELDS,
        ts=BIGINT,
        artist=STRING,
        song=STRING,
        length=DOUBLE,
        repaired=BOOLEAN,
    ),
    partition_by=("year", "month"),
    placement=WriteDistribution.IN_PLACE,
)


def store_plays(plays: DataFrame, catalog: DataFrame, root: str) -> None:
    """Store every play, with null ids where the catalog doesn't have its track yet."""
    fact_df = facts.plays_by_track(plays, catalog).withColumn("repaired", F.lit(False))
    TRACK_PLAYS.at(plays.sparkSession, root).overwrite(fact_df)


def rematch(late_catalog: DataFrame, root: str) -> None:
    """Match stored plays with a null ``song_id`` against late-arriving catalog records.

    Only unmatched plays are joined, and only month partitions with a new match are rewritten.
    """
    table = TRACK_PLAYS.at(late_catalog.sparkSession, root)
    has_song = F.col("song_id").isNotNull()

    def join_unmatched(plays: DataFrame, how: str) -> DataFrame:
        unmatched = plays.filter(~has_song).drop("song_id", "artist_id")
        return match_tracks(unmatched, late_catalog, how)

    def build_update() -> PartitionUpdate:
        affected_partitions = table.partitions_of(
            join_unmatched(table.read(), "left_semi")
        )
        existing = table.read_partitions(affected_partitions)
        rematched = join_unmatched(existing, "left").withColumn("repaired", has_song)
        return PartitionUpdate(existing.filter(has_song).unionByName(rematched))

    update_partitions(table, build_update)


def rematch_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count the plays repaired by rematching, per month and song."""
    repaired = TRACK_PLAYS.at(spark, root).read().filter("repaired")
    return repaired.groupBy("year", "month", "song_id").agg(
        F.count("*").alias("repaired_plays")
    )
