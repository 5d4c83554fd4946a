"""Maintain a table with the latest record per song by upserting catalog deliveries.

The table is partitioned by a hash of ``song_id``, so correcting the year or artist never moves
a song to another partition, which could leave a stale copy behind. The bucket count is the square
root of the initial load's row count and is stored with the table. As a result, the fraction of
the table that a small delivery rewrites shrinks as the table grows.
"""

from math import isqrt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playmart.functions.keys import hash_bucket
from playmart.operators.frames import filter_not_null, union_all
from playmart.plans import star
from playmart.plans.dimensions import SONG_COLUMNS
from playmart.schemas import CATALOG, DATE, INT, struct_of
from playmart.sources import paths
from playmart.sources.tables import TableLayout, WriteDistribution, StoredTable
from playmart.sources.updates import PartitionUpdate, update_partitions

# Song attribute columns, in tie-breaking order for records with the same date.
_VALUES = ("year", "duration", "title", "artist_id")

# ``original`` holds the values from the initial load, and is null for songs inserted later.
CURRENT_SONGS = TableLayout(
    "current_songs",
    struct_of(
        star.SONGS.schema,
        updated_on=DATE,
        original=StructType([CATALOG[name] for name in _VALUES]),
        bucket=INT,
    ),
    partition_by=("bucket",),
    placement=WriteDistribution.BY_FOLDER,
)


def store_songs(catalog: DataFrame, root: str) -> None:
    """Initialize the table from the catalog, which is treated as older than any delivery."""
    table = CURRENT_SONGS.at(catalog.sparkSession, root)
    num_buckets = isqrt(catalog.count()) + 1
    records = _to_bucketed_records(
        catalog.withColumn("updated_on", F.lit(None).cast(DATE)), num_buckets
    )
    initial_load = _get_latest_records(
        records.withColumn("original", F.struct(*_VALUES))
    )
    table.overwrite(initial_load)
    _bucket_count_path(table).write_text(str(num_buckets))


def upsert_songs(updates: DataFrame, root: str) -> None:
    """Upsert catalog updates, keeping the record with the latest ``file_date`` for each song.

    Taking a maximum is order-independent and idempotent, so deliveries may be applied in any
    order and more than once.
    """
    table = CURRENT_SONGS.at(updates.sparkSession, root)
    num_buckets = int(_bucket_count_path(table).read_text())
    incoming = _to_bucketed_records(
        updates.withColumnRenamed("file_date", "updated_on"), num_buckets
    )

    def merge() -> PartitionUpdate:
        existing = table.read_partitions(table.partitions_of(incoming))
        return PartitionUpdate(_get_latest_records(union_all([existing, incoming])))

    update_partitions(table, merge)


def read_songs(spark: SparkSession, root: str) -> DataFrame:
    """Read current songs, marked 'inserted', 'updated' or 'unchanged' since the initial load."""
    change_type = (
        F.when(F.col("original").isNull(), "inserted")
        .when(F.col("original") == F.struct(*_VALUES), "unchanged")
        .otherwise("updated")
    )
    songs = CURRENT_SONGS.at(spark, root).read()
    return songs.select(*SONG_COLUMNS, "updated_on", change_type.alias("change_type"))


def _bucket_count_path(table: StoredTable) -> paths.HadoopPath:
    return paths.HadoopPath(table.spark, paths.join(table.path, "_buckets"))


def _to_bucketed_records(dated_catalog: DataFrame, num_buckets: int) -> DataFrame:
    bucket = hash_bucket("song_id", num_buckets).alias("bucket")
    return filter_not_null(dated_catalog, "song_id").select(
        *SONG_COLUMNS, "updated_on", bucket
    )


def _get_latest_records(records: DataFrame) -> DataFrame:
    merged = records.groupBy("bucket", "song_id").agg(
        F.max(F.struct("updated_on", *_VALUES)).alias("winner"),
        F.max("original").alias("original"),
    )
    return merged.select("song_id", "winner.*", "original", "bucket")
