"""Compact a stored table into coarser partitions with fewer, larger files."""

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators.bags import diff_rows
from playmart.plans import star
from playmart.sources.tables import TableLayout, StoredTable

SONGS_BY_YEAR = TableLayout("songs_by_year", star.SONGS.schema, partition_by=("year",))


class CompactionError(RuntimeError):
    """Raised when the compacted table's rows don't match the source."""


def compact(source: StoredTable, target: StoredTable) -> None:
    """Overwrite ``target`` with the rows of ``source`` and verify that the tables match.

    The source is never modified. Once this returns, readers can switch to the target and the
    source can be dropped. ``spark.sql.adaptive.advisoryPartitionSizeInBytes`` sets the file size.
    """
    # Opening the source files dominates the cost, so persist one scan for the write and validation.
    source_df = source.read().persist(StorageLevel.DISK_ONLY)
    try:
        target.overwrite(source_df)
        rows_match = diff_rows(source_df, target.read()).isEmpty()
    finally:
        source_df.unpersist()
    if not rows_match:
        raise CompactionError(
            f"{target.path} differs from {source.path}; keep using the latter"
        )


def compact_songs(spark: SparkSession, root: str) -> StoredTable:
    """Compact ``songs``, partitioned by year and artist, into a table partitioned by year only."""
    target = SONGS_BY_YEAR.at(spark, root)
    compact(star.SONGS.at(spark, root), target)
    return target


def compaction_summary(compacted_table: StoredTable) -> DataFrame:
    """Count each year's songs, artist partitions before compaction, and files after it."""
    songs = compacted_table.read().withColumn("file", F.col("_metadata.file_path"))
    return songs.groupBy("year").agg(
        F.count("*").alias("row_count"),
        F.count_distinct(F.coalesce("artist_id", F.lit(""))).alias("folders_before"),
        F.count_distinct("file").alias("files_after"),
    )
