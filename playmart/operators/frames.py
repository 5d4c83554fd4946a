"""Small helpers for building and sizing DataFrames."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SMALL_FILE_BYTES_PER_TASK = 2 << 20

ROWS_PER_TASK = 250_000
_MIN_ROWS_PER_TASK = 1_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_labels(label_column: str, dfs: dict[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a ``label_column`` that holds each one's key in ``dfs``."""
    return union_all(
        df.select(F.lit(label).alias(label_column), "*") for label, df in dfs.items()
    )


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, supports predicate pushdown."""
    return df.filter(
        reduce(lambda a, b: a & b, (F.col(column).isNotNull() for column in columns))
    )


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    nulls = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*nulls).limit(0)


def rebalance(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition by ``columns`` into evenly sized partitions.

    Coalescing and splitting partitions requires AQE. Without it, rows are only hash partitioned.
    """
    if (
        columns
        and df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() != "true"
    ):
        return df.repartition(*columns)
    return df.hint("rebalance", *columns)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return spark._jsparkSession.sessionState().conf().numShufflePartitions()


def compute_partition_count(
    spark: SparkSession, total_size: int | None, target_size: int
) -> int:
    """Return enough partitions to keep each within ``target_size``, and at least the shuffle default."""
    return max(get_shuffle_partitions(spark), -(-(total_size or 0) // target_size))


def partition_count_for_rows(spark: SparkSession, num_rows: int) -> int:
    """Return a partition count that bounds the rows per task, for stages that hold rows in memory.

    AQE sizes partitions by compressed bytes and never exceeds the session's shuffle partitions.
    """
    parallelism = min(
        spark.sparkContext.defaultParallelism, num_rows // _MIN_ROWS_PER_TASK
    )
    return max(1, parallelism, -(-num_rows // ROWS_PER_TASK))


def coalesce_small_files(scan: DataFrame) -> DataFrame:
    """Coalesce a file scan based on its size in bytes. Large files keep their partitions.

    Spark assumes a 4 MB open cost per file, so it creates a task per 32 files, however small.
    """
    num_partitions = compute_partition_count(
        scan.sparkSession, _estimate_size_bytes(scan), SMALL_FILE_BYTES_PER_TASK
    )
    return scan.coalesce(num_partitions)


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return _estimate_size_bytes(df) <= _get_broadcast_threshold(df.sparkSession)


def fits_broadcast_uncompressed(df: DataFrame) -> bool:
    """Return whether ``df`` is within the broadcast threshold, assuming eight bytes per value.

    Spark's estimate uses file size, and Parquet can compress regular data to a few bits per row.
    """
    return df.count() * len(df.columns) * 8 <= _get_broadcast_threshold(df.sparkSession)


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
