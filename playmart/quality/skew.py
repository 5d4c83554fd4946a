"""Profile the star schema's partition skew and join fan-out before writing any data.

For each artist name, the fact table's row count is plays times catalog records. These profiles
multiply the two counts instead of building the fact table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions import clock
from playmart.operators.frames import filter_not_null, union_all
from playmart.plans import dimensions
from playmart.plans.facts import build_artist_lookup, count_songplay_rows


def profile_partition_skew(
    table: DataFrame, partition_by: Sequence[str], weight_col: str | None = None
) -> DataFrame:
    """Return one row of partition size statistics. ``skew`` is max size divided by mean size.

    If ``weight_col`` is given, partition size is the sum of that column instead of the row count.
    """
    size = F.sum(weight_col) if weight_col else F.count("*")
    partitions = table.groupBy(*partition_by).agg(size.alias("rows"))
    return partitions.agg(
        F.lit(",".join(partition_by)).alias("partition_columns"),
        F.count("*").alias("partition_count"),
        F.coalesce(F.sum("rows"), F.lit(0)).alias("row_count"),
        F.min("rows").alias("min_rows"),
        F.max("rows").alias("max_rows"),
        F.avg("rows").alias("mean_rows"),
        F.try_divide(F.max("rows"), F.avg("rows")).alias("skew"),
    )


def profile_star_partition_skew(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Profile the current partitioning and two alternatives: songs by year, songplay by artist."""
    songs = dimensions.songs(catalog)
    month_cols = clock.year_month("event_time")
    time_rows = plays.select("event_time").distinct().select(*month_cols)
    fact_by_month = count_songplay_rows(plays, catalog, play_keys=month_cols)
    fact_by_artist = count_songplay_rows(plays, catalog, catalog_keys=["artist_id"])
    profiles = [
        ("songs", profile_partition_skew(songs, ["year", "artist_id"])),
        ("songs", profile_partition_skew(songs, ["year"])),
        ("time", profile_partition_skew(time_rows, ["year", "month"])),
        (
            "songplay",
            profile_partition_skew(fact_by_month, ["year", "month"], "fact_rows"),
        ),
        (
            "songplay",
            profile_partition_skew(fact_by_artist, ["artist_id"], "fact_rows"),
        ),
    ]
    return union_all(
        df.select(F.lit(name).alias("table_name"), "*") for name, df in profiles
    )


def profile_join_fanout(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the join fan-out and share of fact rows for each played artist name."""
    play_counts = (
        filter_not_null(plays, "artist")
        .groupBy("artist")
        .agg(F.count("*").alias("plays"))
    )
    catalog_counts = (
        build_artist_lookup(catalog)
        .groupBy("artist")
        .agg(
            F.count("*").alias("catalog_rows"),
            F.count_distinct("artist_id").alias("artist_ids"),
        )
    )
    fanout = (
        play_counts.join(catalog_counts, "artist", "left")
        .fillna(0, ["catalog_rows", "artist_ids"])
        .withColumn("fact_rows", F.col("plays") * F.col("catalog_rows"))
    )
    total_fact_rows = fanout.agg(F.sum("fact_rows")).scalar()
    return fanout.withColumn("fact_share", F.try_divide("fact_rows", total_fact_rows))
