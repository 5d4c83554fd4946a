"""Named queries for the JSON sources and the Parquet sinks."""

from pyspark.sql import DataFrame, SparkSession

from playmart.dataset import ACTIVITY_DIR, CATALOG_DIR, Dataset
from playmart.operators.frames import filter_not_null
from playmart.plans import dimensions, star
from playmart.quality.profiles import count_non_nulls
from playmart.sources import json_files, paths
from playmart.sources.inference import read_inferred
from playmart.sources.line_archive import to_archive_path, to_extracted_pattern
from playmart.sources.scratch import scratch_folder

_ALL_FILES_PATTERN = ""


def scan_catalog_json(
    spark: SparkSession, data_dir: str, pattern: str = _ALL_FILES_PATTERN
) -> DataFrame:
    """Read the catalog JSON files as typed records with their source file paths.

    The explicit schema keeps column types stable across loads, regardless of file contents.
    """
    root = _land_json_tree(spark, data_dir, CATALOG_DIR)
    records = json_files.read_catalog(spark, root, to_extracted_pattern(pattern))
    return records.withColumn("file_path", to_archive_path("file_path"))


def scan_activity_json(
    spark: SparkSession, data_dir: str, pattern: str = _ALL_FILES_PATTERN
) -> DataFrame:
    """Read the activity log JSON files as typed records with their source file paths.

    A malformed line yields a row of nulls, so a corrupt upload never blocks a load.
    """
    root = _land_json_tree(spark, data_dir, ACTIVITY_DIR)
    records = json_files.read_activity(spark, root, to_extracted_pattern(pattern))
    return records.withColumn("file_path", to_archive_path("file_path"))


def scan_catalog_by_glob(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read catalog records using a glob that selects the files under the ``A`` directory."""
    return scan_catalog_json(
        spark, data_dir, f"{json_files.CATALOG_FOLDER}/A/*/*/*.json"
    )


def scan_inferred_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the catalog with an inferred schema and return the non-null count of each field."""
    root = _land_json_tree(spark, data_dir, CATALOG_DIR)
    return count_non_nulls(read_inferred(spark, root, _ALL_FILES_PATTERN))


def sink_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the users dimension to an unpartitioned table and read it back."""
    table = star.USERS.at(spark, scratch_folder(spark, "star"))
    table.overwrite(dimensions.users(Dataset(spark, data_dir).events))
    return table.read()


def sink_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the time dimension to a table partitioned by year and month and read it back."""
    table = star.TIME.at(spark, scratch_folder(spark, "star"))
    table.overwrite(dimensions.time(Dataset(spark, data_dir).plays))
    return table.read()


def sink_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the time dimension from all events, overwrite it from timestamped plays, and read it.

    The overwrite replaces the whole table, so nothing from the first write remains, including
    its null-timestamp partition, for which the second write has no rows.
    """
    dataset = Dataset(spark, data_dir)
    table = star.TIME.at(spark, scratch_folder(spark, "star"))
    table.overwrite(dimensions.time(dataset.events))
    table.overwrite(dimensions.time(filter_not_null(dataset.plays, "ts")))
    return table.read()


def _land_json_tree(spark: SparkSession, data_dir: str, subdir: str) -> str:
    return paths.join(Dataset(spark, data_dir).land_files(subdir), subdir)
