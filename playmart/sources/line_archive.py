"""Line archives: trees of small text files stored as one table of (file_path, line_no, raw_line).

An archive is cheap to store and audit. ``unpack`` extracts it back into files for jobs that read
from a landing directory.

The file ``a/b.json`` is extracted to ``0/a/b.json``; long files continue in ``1/a/b.json`` and so
on. Spark skips names that start with ``_`` or ``.``, so these are escaped with a ``~`` prefix, as
are names that already start with ``~``. ``to_extracted_pattern`` and ``to_archive_path`` convert
between archive paths and extracted paths.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions import ColumnOrName
from playmart.functions.numbers import floor_div
from playmart.operators.frames import partition_count_for_rows
from playmart.sources import paths
from playmart.sources.json_files import JSON_SUFFIX

LINES_PER_PART = 500_000


def json_lines(archive: DataFrame) -> DataFrame:
    """Filter the archive to lines from ``.json`` files; other files aren't treated as input."""
    return archive.filter(F.col("file_path").endswith(JSON_SUFFIX))


def unpack(archive: DataFrame, root: str, lines_per_part: int = LINES_PER_PART) -> int:
    """Extract the archive under ``root`` and return the number of files written.

    Executors write the files. Files longer than ``lines_per_part`` are split into parts so they
    can be written in parallel. Range partitioning by path balances line counts across tasks; hash
    partitioning would assign several long files to some tasks and cause skew.
    """
    spark = archive.sparkSession
    target = paths.HadoopPath(spark, root)
    paths.HadoopPath(spark, paths.join(root, "0")).make_folder()
    part_index = floor_div(F.col("line_no") - 1, lines_per_part).cast("string")
    escaped_path = F.regexp_replace("file_path", r"(\A|/)(?=[_.~])", "$1~")
    file_counts = (
        archive.withColumn("file_path", F.concat_ws("/", part_index, escaped_path))
        .repartitionByRange(
            partition_count_for_rows(spark, archive.count()), "file_path"
        )
        .sortWithinPartitions("file_path", "line_no")
        .select("file_path", F.concat("raw_line", F.lit("\n")).alias("line"))
        .mapInArrow(_file_writer(target.uri), "files bigint")
    )
    return file_counts.agg(F.sum("files")).first()[0] or 0


def to_extracted_pattern(pattern: str) -> str:
    """Convert an archive path pattern to one matching all extracted parts of the same files."""

    def escape_segment(segment: str) -> str:
        if segment.startswith(("?", "[", "{")):
            return "{~,}" + segment
        return "~" + segment if segment.startswith(("_", ".", "~")) else segment

    return "/".join(["*", *map(escape_segment, filter(None, pattern.split("/")))])


def to_archive_path(file_path: ColumnOrName) -> Column:
    """Convert the path of an extracted file or part back to its archive path."""
    escaped_path = F.regexp_replace(file_path, r"\A[^/]*/", "")
    return F.regexp_replace(escaped_path, r"(\A|/)~", "$1")


def _file_writer(root_uri: str):
    """Build a ``mapInArrow`` function that writes lines, already sorted by path, to files.

    It is a closure so that executors don't need this package installed.
    """
    arrow_uri = root_uri.replace("s3a://", "s3://", 1)

    def write_files(batches):
        import posixpath
        from itertools import groupby
        from operator import itemgetter
        from uuid import uuid4

        import pyarrow.compute
        import pyarrow.fs

        def iter_chunks():
            """Yield the path and a buffer of concatenated lines for each file in each batch."""
            for batch in batches:
                runs = pyarrow.compute.run_end_encode(batch["file_path"])
                lines = pyarrow.ListArray.from_arrays(
                    [0, *runs.run_ends.tolist()], batch["line"]
                )
                texts = pyarrow.compute.binary_join(
                    lines, pyarrow.scalar("", batch["line"].type)
                )
                yield from zip(
                    runs.values.tolist(), (text.as_buffer() for text in texts)
                )

        fs, root = pyarrow.fs.FileSystem.from_uri(arrow_uri)
        file_count = 0
        for file_path, chunks in groupby(iter_chunks(), key=itemgetter(0)):
            directory, name = posixpath.split(posixpath.join(root, file_path))
            fs.create_dir(directory)
            # Readers skip dotfiles, so a task that fails mid-write exposes no partial input.
            temp_path = posixpath.join(directory, f".{uuid4().hex}")
            with fs.open_output_stream(temp_path, compression=None) as out:
                for _, chunk in chunks:
                    out.write(chunk)
            fs.move(temp_path, posixpath.join(directory, name))
            file_count += 1
        yield pyarrow.record_batch(
            {"files": pyarrow.array([file_count], pyarrow.int64())}
        )

    return write_files
