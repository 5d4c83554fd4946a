"""Named queries for profiles and audits."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from playmart import schemas
from playmart.dataset import ACTIVITY_DIR, CATALOG_DIR, Dataset
from playmart.operators.frames import union_with_labels
from playmart.plans.facts import count_songplays_by_key
from playmart.plans.star import Star
from playmart.quality import audits, drift, matching, profiles, skew
from playmart.sources.inference import infer_schema
from playmart.sources.line_archive import json_lines

# Activity log fields used as join or grouping keys.
KEY_FIELDS = ("artist", "userId", "location")


def infer_json_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each JSON source directory.

    Compare the result with the declared schemas to find unknown fields and mixed types.
    """
    data = Dataset(spark, data_dir)
    archives = {ACTIVITY_DIR: data.activity_lines, CATALOG_DIR: data.catalog_lines}
    inferred = {source: infer_schema(json_lines(df)) for source, df in archives.items()}
    return union_with_labels("dataset", inferred)


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types in each log folder.

    Identifies the first file in which the app sent a new field or a different type.
    """
    lines = json_lines(Dataset(spark, data_dir).activity_lines)
    return drift.profile_schema_drift(lines, declared=schemas.ACTIVITY.names)


def preview_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one sample row from each star schema table."""
    data = Dataset(spark, data_dir)
    return profiles.preview(Star.glimpse(data.events, data.catalog).tables())


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null, distinct and most-frequent-value counts for every raw column.

    A dominant value indicates that joining or grouping on the column will be skewed.
    """
    return _profile_inputs(Dataset(spark, data_dir), profiles.column_profile)


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of every raw column.

    The input rows are not shuffled, so this is a cheap first check of a partition column.
    """
    return _profile_inputs(Dataset(spark, data_dir), profiles.approx_distinct_profile)


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the log's join and grouping key values with a frequency of at least 1%."""
    return profiles.find_heavy_hitters(
        Dataset(spark, data_dir).activity_log, KEY_FIELDS
    )


def partition_skew_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report partition count and skew for each candidate partitioning scheme.

    Over-partitioning produces small files, and skewed partitions cause straggler tasks.
    """
    data = Dataset(spark, data_dir)
    return skew.profile_star_partition_skew(data.plays, data.catalog)


def join_fanout_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the artist join's fan-out and dropped plays for each artist name."""
    data = Dataset(spark, data_dir)
    return skew.profile_join_fanout(data.plays, data.catalog)


def star_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate keys, orphaned fact rows and unmatched plays in the star schema.

    Parquet has no key constraints, so these would otherwise surface only as incorrect reports.
    """
    data = Dataset(spark, data_dir)
    fact_keys = count_songplays_by_key(data.plays, data.catalog)
    return audits.star_integrity(
        Star.build(data.events, data.catalog), data.plays, fact_keys
    )


def cast_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw values that become null when cast to 32-bit integers."""
    return audits.audit_cast_losses(Dataset(spark, data_dir).activity_log)


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving and duplicate records per log file date.

    Shows the lookback window a backfill needs and how much duplicates inflate the counts.
    """
    return audits.audit_deliveries(Dataset(spark, data_dir).activity_log)


def unmatched_artist_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a catalog name for each played artist name that has no exact match."""
    data = Dataset(spark, data_dir)
    return matching.find_unmatched_artist_candidates(data.plays, data.catalog)


def duplicate_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recordings that appear in the catalog under two song ids.

    Their plays are either split between the ids or all attributed to one.
    """
    return matching.find_duplicate_songs(Dataset(spark, data_dir).catalog)


def artist_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group artist ids that are connected by shared names.

    Within a group, joining on artist name attributes plays to the wrong artists.
    """
    return matching.group_artist_identities(Dataset(spark, data_dir).catalog)


def _profile_inputs(
    data: Dataset, profiler: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    tables = {"activity_log": data.activity_log, "song_catalog": data.catalog}
    return union_with_labels(
        "table_name", {name: profiler(table) for name, table in tables.items()}
    )
