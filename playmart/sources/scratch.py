"""Scratch space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Intermediate results are written there as Parquet. Unlike cached blocks they outlive a lost
executor, they cut the lineage of iterative jobs, and their file sizes tell the planner what is
small enough to broadcast.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from playmart.sources import paths

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temp directory only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
        )
    return _get_local_temp_root()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty scratch directory that is deleted when the application exits."""
    path = _unique_scratch_path(spark, label)
    paths.ManagedFolder(spark, path).remove_on_exit()
    return path


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so it is computed only once."""
    return _write_and_read_back(df, scratch_folder(df.sparkSession, label))


@contextmanager
def staged(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like ``materialize``, but the table is deleted when the context exits."""
    path = _unique_scratch_path(df.sparkSession, label)
    managed_dir = paths.ManagedFolder(df.sparkSession, path)
    try:
        yield _write_and_read_back(df, path)
    finally:
        managed_dir.remove()


class Workspace:
    """Context manager that tracks a multi-step job's intermediate tables and deletes them on exit.

    This limits disk usage to that of the largest step rather than the sum of all steps. Call
    ``materialize`` on any result that must outlive the context.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._purpose = label
        self._tables: dict[DataFrame, paths.ManagedFolder] = {}

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_) -> None:
        self.release(*self._tables)

    def store(self, df: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
        """Materialize ``df``, then delete its shuffle files and the table it replaces."""
        path = _unique_scratch_path(self._spark, self._purpose)
        managed_dir = paths.ManagedFolder(self._spark, path)
        previous_cleanup = self._spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        self._spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            table = _write_and_read_back(df, path)
        except BaseException:
            managed_dir.remove()
            raise
        finally:
            self._spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_cleanup)
        self._tables[table] = managed_dir
        self.release(replacing)
        return table

    def release(self, *tables: DataFrame | None) -> None:
        """Delete tables that are no longer needed, ignoring any not stored by this workspace."""
        for table in tables:
            if table in self._tables:
                self._tables.pop(table).remove()


@cache
def _get_local_temp_root() -> str:
    return tempfile.mkdtemp(prefix="playmart-")


def _unique_scratch_path(spark: SparkSession, label: str) -> str:
    return paths.join(get_checkpoint_root(spark), f"playmart-{label}-{uuid4().hex}")


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
