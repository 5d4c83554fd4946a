"""Write a large number of small Parquet partitions to a local or mounted filesystem.

Without its native library, Hadoop spawns a ``chmod`` process for every directory, file and
checksum it creates there, which takes far longer than writing a few rows. To avoid that overhead,
tasks write the files with PyArrow instead.
"""

import posixpath
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.sources import paths

# The directory name Spark uses for a null or empty partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def has_path_safe_partition(partition_by: Sequence[str]) -> Column:
    """Return whether a row's partition values can be used in a path without escaping."""
    values = (F.col(name).cast("string") for name in partition_by)
    return F.concat_ws("", *values).rlike(r"\A[\w.~-]*\z")


def add_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write rows with path-safe partition values to new partitions, without a shuffle.

    The files stay in a hidden staging directory until all tasks have succeeded.
    """
    spark = df.sparkSession
    segments = []
    for name in partition_by:
        value = F.coalesce(
            F.nullif(F.col(name).cast("string"), F.lit("")), F.lit(NULL_PARTITION)
        )
        segments.append(F.concat(F.lit(f"{name}="), value))
    output_df = df.withColumn("_folder", F.concat_ws("/", *segments)).drop(
        *partition_by
    )
    staging_dir = paths.ManagedFolder(spark, paths.join(path, "_drafts"))
    try:
        write_fn = _file_writer(staging_dir.uri)
        output_df.sortWithinPartitions("_folder").mapInArrow(
            write_fn, "files bigint"
        ).collect()
        _merge_folders(staging_dir, paths.HadoopPath(spark, path))
    finally:
        staging_dir.remove()


def _merge_folders(source: paths.HadoopPath, target: paths.HadoopPath) -> None:
    """Move the contents of ``source`` to ``target``, recursing only into directories in both."""
    for name in map(posixpath.basename, source.entries()):
        if target.below(name).exists():
            _merge_folders(source.below(name), target.below(name))
        else:
            source.below(name).rename(target.below(name))


def _file_writer(root_uri: str):
    """Return a ``mapInArrow`` function that writes rows already sorted by ``_folder``.

    It is a closure so that executors don't need this package installed.
    """

    def write_files(batches):
        from itertools import chain, groupby, pairwise
        from operator import itemgetter
        from uuid import uuid4

        import pyarrow.compute
        import pyarrow.fs
        import pyarrow.parquet
        from pyspark import TaskContext

        def iter_slices():
            for batch in batches:
                runs = pyarrow.compute.run_end_encode(batch["_folder"])
                data = batch.drop_columns("_folder")
                offsets = [0, *runs.run_ends.tolist()]
                for folder, (start, end) in zip(
                    runs.values.tolist(), pairwise(offsets)
                ):
                    yield folder, data[start:end]

        fs, root = pyarrow.fs.FileSystem.from_uri(root_uri)
        # A retried task overwrites its own files. Readers ignore the dot-prefixed temporary file
        # left by a failed attempt.
        file_name = f"part-{TaskContext.get().partitionId():05d}.snappy.parquet"
        file_count = 0
        for folder, slices in groupby(iter_slices(), key=itemgetter(0)):
            fs.create_dir(f"{root}/{folder}")
            temp_path = f"{root}/{folder}/.{uuid4().hex}"
            first = next(slices)
            with pyarrow.parquet.ParquetWriter(
                temp_path, first[1].schema, fs, write_page_checksum=True
            ) as writer:
                for _, batch_slice in chain([first], slices):
                    writer.write_batch(batch_slice)
            fs.move(temp_path, f"{root}/{folder}/{file_name}")
            file_count += 1
        yield pyarrow.record_batch(
            {"files": pyarrow.array([file_count], pyarrow.int64())}
        )

    return write_files
