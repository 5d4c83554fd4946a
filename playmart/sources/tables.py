"""Tables stored as plain Parquet directories with a declared schema and partition layout."""

import secrets
from collections.abc import Collection
from contextlib import nullcontext
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playmart.functions.keys import surrogate_id
from playmart.operators.frames import (
    empty_frame,
    coalesce_small_files,
    rebalance,
    get_shuffle_partitions,
)
from playmart.settings import setting
from playmart.sources import paths, small_files
from playmart.sources.scratch import staged

_MARK_SUCCESS_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_JOB_ATTEMPT_CONF = "mapreduce.job.application.attempt.id"

# By default a task sorts all of its rows by partition before writing. With this setting it uses
# concurrent writers, and falls back to sorting only once it has seen that many partitions.
_MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_WRITERS_IN_PLACE = 32


class WriteDistribution(Enum):
    """How rows are distributed across write tasks."""

    # Few, evenly sized files: a shuffle merges small partitions and splits large ones.
    BY_SIZE = auto()
    # Range partitioning, for tables with many small partitions, where file creation rather than
    # data volume dominates the cost.
    BY_RANGE = auto()
    # Like BY_RANGE, but hash partitioned to avoid the sampling pass. Writes one file per
    # partition, so use it only when no partition can be large.
    BY_FOLDER = auto()
    # No shuffle: each task writes the rows it has. For large tables with few partitions.
    IN_PLACE = auto()


@dataclass(frozen=True)
class TableLayout:
    """The storage layout of a table under an output root.

    Attributes:
        name: the table's directory name.
        schema: its columns in order, including partition columns.
        partition_by: the partition columns.
        placement: how rows are distributed across files.
        surrogate_key: a column populated with unique positive ids on write.
    """

    name: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    placement: WriteDistribution = WriteDistribution.BY_SIZE
    surrogate_key: str | None = None

    def at(self, spark: SparkSession, root: str) -> "StoredTable":
        return StoredTable(spark, paths.join(root, self.name), self)


@dataclass(frozen=True)
class StoredTable:
    """A Parquet table at a specific path.

    Partitions are identified by relative path, such as ``year=2018/month=11``. Methods that take
    or return these paths are intended for calendar and bucket columns with bounded cardinality.
    """

    spark: SparkSession
    path: str
    layout: TableLayout

    def exists(self) -> bool:
        return paths.HadoopPath(self.spark, self.path).exists()

    def has_partition(self, partition: str) -> bool:
        return paths.HadoopPath(self.spark, paths.join(self.path, partition)).exists()

    def read(self) -> DataFrame:
        """Read the table, with partition columns in their declared positions and types."""
        schema = self.layout.schema
        df = self.spark.read.schema(schema).parquet(self.path).select(*schema.names)
        return (
            coalesce_small_files(df)
            if self.layout.placement is WriteDistribution.BY_RANGE
            else df
        )

    def read_or_empty(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it doesn't exist."""
        return (
            self.read()
            if self.exists()
            else empty_frame(self.spark, self.layout.schema)
        )

    def read_partitions(self, partitions: Collection[str]) -> DataFrame:
        """Read the given partitions. Partition pruning skips all other data files."""
        return self.read_or_empty().filter(
            self._partition_name().isin(list(partitions))
        )

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the sorted, distinct partition paths of the rows in ``df``."""
        return sorted(
            name for (name,) in df.select(self._partition_name()).distinct().collect()
        )

    def overwrite(
        self, df: DataFrame, ids_after: int = 0, ids: Observation | None = None
    ) -> None:
        """Overwrite the whole table, removing all existing partitions.

        Surrogate ids start above ``ids_after``; ``ids`` observes their maximum as ``highest``.
        """
        options = {"partitionOverwriteMode": "static"}
        if not self._has_small_local_files():
            self._save(df, "overwrite", options, ids_after, ids)
            return
        partition_by = self.layout.partition_by
        is_path_safe = small_files.has_path_safe_partition(partition_by)
        with staged(self._typed(df), "rows") as staged_df:
            # Spark replaces the old table and writes the partitions whose values need escaping.
            self._save(
                staged_df.filter(~is_path_safe),
                "overwrite",
                options | {_MARK_SUCCESS_CONF: False},
            )
            small_files.add_partitions(
                self._placed(staged_df.filter(is_path_safe)), self.path, partition_by
            )
        paths.HadoopPath(self.spark, paths.join(self.path, "_SUCCESS")).write_text("")

    def append(self, df: DataFrame) -> None:
        """Append rows as new files. Use ``AppendJournal`` for tables with a surrogate key."""
        # Hadoop commits all finished tasks in the job attempt directory, which every job shares by
        # default. A random attempt id avoids also committing the leftover output of a killed job.
        self._save(df, "append", {_JOB_ATTEMPT_CONF: secrets.randbits(31)})

    def overwrite_partitions(self, df: DataFrame, ids_after: int = 0) -> None:
        """Overwrite the partitions present in ``df``, leaving all other files untouched."""
        self._save(df, "overwrite", {"partitionOverwriteMode": "dynamic"}, ids_after)

    def clear_partition(self, partition: str) -> None:
        """Truncate a partition, which ``overwrite_partitions`` can't do."""
        if self.has_partition(partition):
            empty_df = empty_frame(self.spark, self.layout.schema).drop(
                *self.layout.partition_by
            )
            empty_df.write.mode("overwrite").parquet(paths.join(self.path, partition))

    def _has_small_local_files(self) -> bool:
        layout = self.layout
        if layout.placement is not WriteDistribution.BY_RANGE or layout.surrogate_key:
            return False
        return paths.HadoopPath(self.spark, self.path).uri.startswith("file:")

    def _save(
        self,
        df: DataFrame,
        mode: str,
        options: dict,
        ids_after: int = 0,
        ids: Observation | None = None,
    ) -> None:
        output_df = self._placed(df, ids_after)
        if ids is not None:
            output_df = output_df.observe(
                ids, F.max(self.layout.surrogate_key).alias("highest")
            )
        writer = output_df.write.partitionBy(*self.layout.partition_by)
        concurrent_writers = setting(
            df.sparkSession, _MAX_WRITERS_CONF, _MAX_WRITERS_IN_PLACE
        )
        with (
            concurrent_writers
            if self.layout.placement is WriteDistribution.IN_PLACE
            else nullcontext()
        ):
            writer.save(self.path, "parquet", mode, **options)

    def _placed(self, df: DataFrame, ids_after: int = 0) -> DataFrame:
        layout = self.layout
        df = df.select(
            *(name for name in layout.schema.names if name != layout.surrogate_key)
        )
        if layout.placement is WriteDistribution.BY_SIZE:
            df = rebalance(df, *layout.partition_by)
        elif layout.placement is WriteDistribution.BY_RANGE:
            range_columns = dict.fromkeys([*layout.partition_by, *df.columns])
            df = df.repartitionByRange(
                get_shuffle_partitions(self.spark), *range_columns
            )
        elif layout.placement is WriteDistribution.BY_FOLDER:
            df = df.repartition(
                get_shuffle_partitions(self.spark), *layout.partition_by
            )
        if layout.surrogate_key:
            df = df.withColumn(layout.surrogate_key, surrogate_id(ids_after))
        return self._typed(df)

    def _typed(self, df: DataFrame) -> DataFrame:
        fields = self.layout.schema
        return df.select(*(F.col(field.name).cast(field.dataType) for field in fields))

    def _partition_name(self) -> Column:
        segments = []
        for name in self.layout.partition_by:
            value = F.coalesce(
                F.col(name).cast("string"), F.lit(small_files.NULL_PARTITION)
            )
            segments.append(F.concat(F.lit(f"{name}="), value))
        return F.concat_ws("/", *segments)
