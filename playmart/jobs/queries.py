"""Named queries that run a batch job in a scratch directory and return its stored output."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart import schemas
from playmart.concurrency import run_concurrently
from playmart.dataset import ACTIVITY_DIR, CATALOG_DIR, Dataset
from playmart.jobs import (
    compaction,
    current_songs,
    deliveries,
    months,
    quarantine,
    rematch,
    sampling,
)
from playmart.operators.frames import union_with_labels, union_all
from playmart.plans import facts, star
from playmart.plans.events import is_play, to_events, to_plays
from playmart.sources import json_files, line_archive
from playmart.sources.scratch import materialize, scratch_folder

# Input files for a trial run: one catalog directory and one month of logs.
SAMPLE_CATALOG_GLOB = "song-data/A/A/A/*.json"
SAMPLE_ACTIVITY_GLOB = "log-data/2018/11/*.json"


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the activity and catalog JSON files and return the quarantined lines.

    A regular load silently converts invalid values to null. This keeps the raw lines for tracing.
    """
    data = Dataset(spark, data_dir)
    root = scratch_folder(spark, "validated")
    sources = {
        ACTIVITY_DIR: (data.activity_lines, schemas.ACTIVITY),
        CATALOG_DIR: (data.catalog_lines, schemas.CATALOG),
    }
    validations = [
        partial(
            quarantine.quarantine, line_archive.json_lines(archive), schema, root, name
        )
        for name, (archive, schema) in sources.items()
    ]
    run_concurrently(spark, *validations)
    quarantined = {
        name: quarantine.quarantine_layout(name).at(spark, root).read()
        for name in sources
    }
    return union_with_labels("dataset", quarantined)


def incremental_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load monthly deliveries and summarize what each added to each fact table partition.

    An incremental load processes only its own rows, while a full refresh reprocesses all history.
    """
    data = Dataset(spark, data_dir)
    root = scratch_folder(spark, "star")
    deliveries.load_monthly_deliveries(data.activity_log, data.catalog, root)
    fact = deliveries.DELIVERED_SONGPLAY.at(spark, root)
    return deliveries.delivery_summary(fact.read_or_empty())


def backfill_month(
    spark: SparkSession, data_dir: str, year: int = 2018, month: int = 11
) -> DataFrame:
    """Return row counts per partition as of the end of a month and after backfilling that month.

    Plays can arrive weeks late; a backfill picks them up at the cost of rewriting one month.
    """
    data = Dataset(spark, data_dir)
    root = scratch_folder(spark, "star")
    fact = star.SONGPLAY.at(spark, root)

    def count_rows_per_partition(count_col: str) -> DataFrame:
        return fact.read().groupBy("year", "month").agg(F.count("*").alias(count_col))

    on_time = data.activity_log.filter(
        F.col("file_date") <= F.last_day(F.lit(date(year, month, 1)))
    )
    fact.overwrite(
        facts.build_songplay_fact(to_plays(to_events(on_time)), data.catalog)
    )
    counts_before = materialize(count_rows_per_partition("rows_before"), "row-counts")
    months.backfill_month(data.plays, data.catalog, root, year, month)
    totals = [
        F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("rows_before", "rows_after")
    ]
    combined_counts = union_all([counts_before, count_rows_per_partition("rows_after")])
    return combined_counts.groupBy("year", "month").agg(*totals)


def stored_month_report(
    spark: SparkSession, data_dir: str, year: int = 2018, month: int = 11
) -> DataFrame:
    """Count one month's fact rows, songs and users per artist and level from the stored table.

    Partition pruning skips the files of all other months.
    """
    data = Dataset(spark, data_dir)
    root = scratch_folder(spark, "star")
    star.SONGPLAY.at(spark, root).overwrite(
        facts.build_songplay_fact(data.plays, data.catalog)
    )
    return months.month_report(spark, root, year, month)


def upsert_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalog, upsert all later deliveries and return the current songs.

    Each song is marked as inserted, updated or unchanged by the deliveries.
    """
    data = Dataset(spark, data_dir)
    root = scratch_folder(spark, "star")
    current_songs.store_songs(data.catalog, root)
    current_songs.upsert_songs(data.catalog_updates, root)
    return current_songs.read_songs(spark, root)


def rematch_late_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored plays matched by late-arriving catalog records, per month and song.

    New releases are played before the catalog lists them, and would otherwise stay unmatched.
    """
    data = Dataset(spark, data_dir)
    root = scratch_folder(spark, "star")
    rematch.store_plays(data.plays, data.catalog, root)
    rematch.rematch(data.catalog_updates, root)
    return rematch.rematch_summary(spark, root)


def sample_listeners(
    spark: SparkSession, data_dir: str, share: float = 0.1, seed: int = 0
) -> DataFrame:
    """Store a sample of users and count each sampled user's events and plays.

    Sampling users rather than rows keeps sessions and histories intact for trial runs.
    """
    activity_log = Dataset(spark, data_dir).activity_log
    root = scratch_folder(spark, "sample")
    sample = to_events(sampling.store_sample(activity_log, root, share, seed).read())
    return sample.groupBy("user_id").agg(
        F.count("*").alias("event_count"), F.count_if(is_play()).alias("plays")
    )
