"""Reconcile, backfill and report on month partitions of the songplay fact table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions import clock
from playmart.jobs.deliveries import record_processed_files, recover_fact_table
from playmart.operators.frames import union_all
from playmart.plans import facts, star
from playmart.sources.appends import AppendJournal


def find_stale_months(plays: DataFrame, catalog: DataFrame, root: str) -> DataFrame:
    """Return the months that need a backfill, where ``stored_rows`` differs from ``expected_rows``.

    Only counts are compared, so neither the stored nor the expected fact table is read row by row.
    """
    fact_df = star.SONGPLAY.at(plays.sparkSession, root).read_or_empty()
    stored_counts = fact_df.groupBy("year", "month").agg(
        F.count("*").alias("stored_rows")
    )
    expected_counts = facts.count_songplay_rows(
        plays, catalog, clock.year_month("event_time")
    )
    return (
        union_all([stored_counts, expected_counts])
        .groupBy("year", "month")
        .agg(
            F.zeroifnull(F.sum("stored_rows")).alias("stored_rows"),
            F.zeroifnull(F.sum("fact_rows")).alias("expected_rows"),
        )
        .filter(F.col("stored_rows") != F.col("expected_rows"))
    )


def backfill_month(
    plays: DataFrame, catalog: DataFrame, root: str, year: int, month: int
) -> None:
    """Rebuild one month of the fact table from ``plays``, leaving other partitions untouched.

    New ids start above the high-water mark, so they stay unique. Later deliveries of
    the same files will skip this month's plays.
    """
    fact = star.SONGPLAY.at(plays.sparkSession, root)
    journal = AppendJournal(recover_fact_table(fact.spark, root))
    partition = star.month_partition(year, month)
    play_year, play_month = clock.year_month("event_time")
    plays = plays.filter(
        clock.month_pushdown_filter("ts", year, month)
        & (play_year == year)
        & (play_month == month)
    )
    if facts.get_matched_artists(plays, catalog).isEmpty():
        fact.clear_partition(partition)
        return
    max_id = journal.highest_id()
    journal.note_highest_id(None)
    fact.overwrite_partitions(
        facts.build_songplay_fact(plays, catalog), ids_after=max_id
    )
    journal.note_highest_id(
        fact.read_partitions([partition]).agg(F.max("songplay_id")).first()[0]
    )
    record_processed_files(fact, plays, only_month=date(year, month, 1))


def month_report(spark: SparkSession, root: str, year: int, month: int) -> DataFrame:
    """Count fact rows, songs and users per artist and level, scanning only the given month."""
    fact_df = star.SONGPLAY.at(spark, root).read()
    return (
        fact_df.filter((F.col("year") == year) & (F.col("month") == month))
        .groupBy("artist_id", "level")
        .agg(
            F.count("*").alias("fact_rows"),
            F.count_distinct("song_id").alias("song_count"),
            F.count_distinct("user_id").alias("user_count"),
        )
    )
