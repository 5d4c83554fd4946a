"""Batch and streaming readers for directories of JSON Lines files.

Files are selected by a pattern relative to an input root. A pattern ending in ``.json`` is a glob
over whole file paths, such as ``log-data/2018/11/*.json``. Any other pattern matches directories,
which are searched recursively for ``.json`` files. Other files, such as abandoned ``.json.tmp``
uploads, are never opened. Spark can't list names that start with ``_`` or ``.``, so a pattern
that matches such a file is rejected to avoid a partial read.
"""

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playmart import schemas
from playmart.functions import json
from playmart.operators.frames import coalesce_small_files
from playmart.sources import paths

JSON_SUFFIX = ".json"
CATALOG_FOLDER = "song-data"
ACTIVITY_FOLDER = "log-data"

# By default, a file stream skips files last modified more than a week before the newest file.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def read_catalog(
    spark: SparkSession,
    root: str,
    pattern: str = CATALOG_FOLDER,
    fail_fast: bool = False,
) -> DataFrame:
    """Read catalog records from JSON files, with ``file_path`` relative to ``root``."""
    return parse_records(read_lines(spark, root, pattern), schemas.CATALOG, fail_fast)


def read_activity(
    spark: SparkSession,
    root: str,
    pattern: str = ACTIVITY_FOLDER,
    fail_fast: bool = False,
) -> DataFrame:
    """Read activity records from JSON files, with ``file_path`` relative to ``root``."""
    return parse_records(read_lines(spark, root, pattern), schemas.ACTIVITY, fail_fast)


def stream_activity(
    spark: SparkSession,
    root: str,
    pattern: str = ACTIVITY_FOLDER,
    fail_fast: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream activity records from JSON files as they arrive, with a ``source_file`` column."""
    _glob_and_validate(spark, root, pattern)
    dir_glob, options = _resolve_scan_args(root, pattern)
    if files_per_batch:
        options["maxFilesPerTrigger"] = str(files_per_batch)
    lines = spark.readStream.options(**options, **UNLIMITED_FILE_AGE_OPTIONS).text(
        dir_glob
    )
    records = parse_records(_with_file_path(lines, root), schemas.ACTIVITY, fail_fast)
    return with_source_file(records, root)


def read_lines(spark: SparkSession, root: str, pattern: str) -> DataFrame:
    """Read the non-blank lines of the matching files as ``file_path`` and ``raw_line``."""
    if not _glob_and_validate(spark, root, pattern):
        raise FileNotFoundError(f"nothing under {root} matches {pattern!r}")
    dir_glob, options = _resolve_scan_args(root, pattern)
    return _with_file_path(
        coalesce_small_files(spark.read.options(**options).text(dir_glob)), root
    )


def with_source_file(records: DataFrame, root: str) -> DataFrame:
    """Add the fully qualified ``source_file`` path, which loads use to track processed files."""
    root_path = str(paths.HadoopPath(records.sparkSession, root)).rstrip("/")
    return records.withColumn(
        "source_file", F.concat_ws("/", F.lit(root_path), "file_path")
    )


def drop_blank_lines(lines: DataFrame) -> DataFrame:
    """Keep only rows whose ``raw_line`` contains a non-whitespace character."""
    return lines.filter(F.col("raw_line").rlike(r"(?U)\S"))


def parse_records(
    lines: DataFrame, schema: StructType, fail_fast: bool = False
) -> DataFrame:
    """Replace ``raw_line`` with the parsed ``schema`` fields, giving exactly one record per line.

    Missing or mistyped fields become null without affecting the rest of the record. A line that
    isn't a single JSON object yields an all-null record, or fails the job if ``fail_fast`` is set.
    Spark's JSON source can't guarantee one record per line because it explodes top-level arrays.
    """
    passthrough_cols = [name for name in lines.columns if name != "raw_line"]
    parsed = lines.withColumn("record", json.parse_line("raw_line", schema))
    if fail_fast:
        error_message = F.concat(F.lit("not a JSON object: "), "raw_line")
        assertion = F.assert_true(F.isnotnull("record"), error_message)
        parsed = parsed.filter(assertion.isNull())
    return parsed.select(
        *passthrough_cols, *json.typed_fields("raw_line", "record", schema)
    )


def _resolve_scan_args(root: str, pattern: str) -> tuple[str, dict[str, str]]:
    """Return the directory glob and reader options that select the files matching ``pattern``.

    File names are matched with ``pathGlobFilter``; expanding them in the path would cost one
    status call per file.
    """
    options = {"lineSep": "\n"}
    if pattern.endswith(JSON_SUFFIX):
        dir_glob, options["pathGlobFilter"] = posixpath.split(pattern)
    else:
        dir_glob = pattern
        options.update(pathGlobFilter=f"*{JSON_SUFFIX}", recursiveFileLookup="true")
    return paths.join(root, dir_glob).rstrip("/"), options


def _glob_and_validate(spark: SparkSession, root: str, pattern: str) -> list[str]:
    """Return the matching files or directories, raising if Spark would skip a selected file."""
    glob = paths.HadoopPath(spark, paths.join(root, pattern))
    matches = glob.matches()
    is_file_glob = pattern.endswith(JSON_SUFFIX)
    for file in matches if is_file_glob else glob.files_in(matches, JSON_SUFFIX):
        listed_names = file.split("/")[
            -1 if is_file_glob else matches[0].count("/") + 1 :
        ]
        if any(name.startswith(("_", ".")) for name in listed_names):
            raise ValueError(
                f"Spark would skip {file}; rename it, or leave it out of the pattern"
            )
    return matches


def _with_file_path(lines: DataFrame, root: str) -> DataFrame:
    depth = paths.HadoopPath(lines.sparkSession, root).depth
    file_path = _relative_path(F.col("_metadata.file_path"), depth)
    return drop_blank_lines(
        lines.select(file_path.alias("file_path"), F.col("value").alias("raw_line"))
    )


def _relative_path(file_uri: Column, root_depth: int) -> Column:
    scheme_and_root = rf"\A[^/]*(?://[^/]*)?(?:/[^/]+){{{root_depth}}}/"
    encoded = F.regexp_replace(file_uri, scheme_and_root, "")
    # Escape plus signs: they are literal in a URI, but url_decode would turn them into spaces.
    return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
