"""Load the star schema incrementally, one delivery at a time.

Fact rows are tagged with the delivery name and appended to their event month's partition, however
late they arrive. The fact table's journal ensures each delivery is appended exactly once, without
scanning existing rows. Every load also records its processed log files, so none is loaded twice.
"""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.concurrency import run_concurrently
from playmart.functions import clock
from playmart.operators.joins import balanced_join
from playmart.plans import dimensions, facts, star
from playmart.plans.events import to_events, to_plays
from playmart.plans.star import month_partition
from playmart.schemas import DATE, STRING, struct_of
from playmart.sources.appends import AppendJournal, append_if_absent
from playmart.sources.tables import TableLayout, WriteDistribution, StoredTable
from playmart.sources.updates import (
    PartitionUpdate,
    recover_pending_update,
    update_partitions,
)

# The fact table plus a ``delivery`` column, which is null in rows written by a refresh or backfill.
DELIVERED_SONGPLAY = replace(
    star.SONGPLAY, schema=struct_of(star.SONGPLAY.schema, delivery=STRING)
)

# Layout for compacting the same table while preserving its surrogate keys.
_COMPACT_SONGPLAY = replace(
    DELIVERED_SONGPLAY, placement=WriteDistribution.BY_SIZE, surrogate_key=None
)

# Log files already loaded into the fact table, either fully or for a single backfilled month.
# Stored in a hidden subdirectory of the fact table, so overwriting that table also resets it.
PROCESSED_FILES = TableLayout(
    "_covered/files", struct_of(source_file=STRING, only_month=DATE)
)


def load_files(events: DataFrame, catalog: DataFrame, root: str, delivery: str) -> bool:
    """Append events from a batch of log files to ``users``, ``time`` and ``songplay``.

    Plays already ingested from the same ``source_file`` by any type of load are skipped.
    Returns False if the delivery was already loaded. ``events`` is read several times.
    """
    spark = events.sparkSession
    plays = to_plays(events)
    fact = recover_fact_table(spark, root)
    if AppendJournal(fact).has(delivery):
        return False
    run_concurrently(
        spark,
        lambda: append_if_absent(star.USERS.at(spark, root), dimensions.users(events)),
        lambda: append_if_absent(star.TIME.at(spark, root), dimensions.time(plays)),
    )
    return load_delivery(
        _filter_unprocessed_plays(plays, fact), catalog, root, delivery
    )


def load_delivery(
    plays: DataFrame, catalog: DataFrame, root: str, delivery: str
) -> bool:
    """Append a delivery's plays to the fact table only. Returns False if it was already loaded."""
    journal = AppendJournal(recover_fact_table(plays.sparkSession, root))
    if journal.has(delivery):
        return False
    fact_df = facts.build_songplay_fact(plays, catalog).withColumn(
        "delivery", F.lit(delivery)
    )
    journal.append(fact_df, delivery, attached=_build_processed_file_rows(plays))
    return True


def record_processed_files(
    fact: StoredTable, plays: DataFrame, only_month: date | None = None
) -> None:
    """Mark the source files of ``plays`` as processed after a refresh or backfill."""
    for layout, files in _build_processed_file_rows(plays, only_month).items():
        layout.at(fact.spark, fact.path).append(files)


def recover_fact_table(spark: SparkSession, root: str) -> StoredTable:
    """Finish any interrupted delivery or compaction and return the table. Call before any write."""
    fact = DELIVERED_SONGPLAY.at(spark, root)
    AppendJournal(fact).finish()
    recover_pending_update(_COMPACT_SONGPLAY.at(spark, root))
    return fact


def load_monthly_deliveries(
    activity_log: DataFrame,
    catalog: DataFrame,
    root: str,
    source_zone: str = clock.SOURCE_ZONE,
) -> list[str]:
    """Load one delivery per ``file_date`` month, in order, and return the names of the new ones."""
    months = activity_log.select(
        F.trunc("file_date", "month"), F.last_day("file_date")
    ).distinct()
    loaded = []
    for first_day, last_day in sorted(months.collect()):
        records = activity_log.filter(F.col("file_date").between(first_day, last_day))
        delivery = f"{first_day.year:04d}-{first_day.month:02d}"
        if load_delivery(
            to_plays(to_events(records, source_zone)), catalog, root, delivery
        ):
            loaded.append(delivery)
    return loaded


def compact_month(spark: SparkSession, root: str, year: int, month: int) -> None:
    """Compact a month partition's delivery files into a few large ones, preserving all values."""
    fact = replace(recover_fact_table(spark, root), layout=_COMPACT_SONGPLAY)
    update_partitions(
        fact,
        lambda: PartitionUpdate(fact.read_partitions([month_partition(year, month)])),
    )


def delivery_summary(fact_df: DataFrame) -> DataFrame:
    """Count rows and distinct users per delivery and month."""
    return fact_df.groupBy("delivery", "year", "month").agg(
        F.count("*").alias("row_count"), F.count_distinct("user_id").alias("user_count")
    )


def _build_processed_file_rows(
    plays: DataFrame, only_month: date | None = None
) -> dict[TableLayout, DataFrame]:
    """Build the rows to append to ``PROCESSED_FILES``; empty if ``plays`` lacks ``source_file``."""
    if "source_file" not in plays.columns:
        return {}
    files = plays.select("source_file").distinct()
    return {PROCESSED_FILES: files.withColumn("only_month", F.lit(only_month))}


def _filter_unprocessed_plays(plays: DataFrame, fact: StoredTable) -> DataFrame:
    processed_files = PROCESSED_FILES.at(fact.spark, fact.path).read_or_empty()
    status_by_file = processed_files.groupBy("source_file").agg(
        F.bool_or(F.isnull("only_month")).alias("is_whole"),
        F.collect_set("only_month").alias("months"),
    )
    is_processed = F.col("is_whole") | F.array_contains(
        "months", clock.month_start("event_time")
    )
    joined = balanced_join(
        plays, status_by_file, "source_file", "left", spread_by=["ts"]
    )
    return joined.filter(~F.coalesce(is_processed, F.lit(False))).select(*plays.columns)
