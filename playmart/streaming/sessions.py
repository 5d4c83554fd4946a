"""Gap-based sessionization of plays, where late plays can extend or merge existing sessions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from playmart.functions import clock
from playmart.functions.numbers import floor_div
from playmart.operators.frames import filter_not_null, partition_count_for_rows
from playmart.operators.intervals import merge_runs, aggregate_bucket_intervals
from playmart.schemas import BIGINT, INT, struct_of
from playmart.sources.scratch import staged
from playmart.sources.tables import TableLayout, StoredTable
from playmart.sources.updates import PartitionUpdate, update_partitions
from playmart.streaming.sinks import for_each_batch

SESSION_GAP_MILLIS = 30 * clock.MINUTE * 1000

_DAY_MILLIS = clock.DAY * 1000

# Sessions are partitioned by their start and end epoch days, so partition pruning alone finds the
# sessions a play could affect, regardless of session length.
LISTENING_SESSIONS = TableLayout(
    "listening_sessions",
    struct_of(
        user_id=INT,
        start_ts=BIGINT,
        end_ts=BIGINT,
        plays=BIGINT,
        first_day=BIGINT,
        last_day=BIGINT,
    ),
    partition_by=("first_day", "last_day"),
)


def sessionize_plays(
    plays: DataFrame, root: str, gap_millis: int = SESSION_GAP_MILLIS
) -> DataStreamWriter:
    """Maintain one row per user session, splitting on gaps longer than ``gap_millis``."""

    def process_batch(batch_df: DataFrame, token: str) -> None:
        table = LISTENING_SESSIONS.at(batch_df.sparkSession, root)
        with staged(
            aggregate_bucket_intervals(batch_df, "user_id", "ts", gap_millis), "batch"
        ) as intervals:
            update_partitions(
                table, lambda: _merge_sessions(table, intervals, gap_millis), token
            )

    valid_plays = filter_not_null(plays, "user_id", "ts").select("user_id", "ts")
    return for_each_batch(valid_plays, root, LISTENING_SESSIONS.name, process_batch)


def read_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Read the stored sessions without their partition columns."""
    table = LISTENING_SESSIONS.at(spark, root)
    return table.read_or_empty().drop(*LISTENING_SESSIONS.partition_by)


def _merge_sessions(
    table: StoredTable, intervals: DataFrame, gap_millis: int
) -> PartitionUpdate:
    """Merge new intervals with the stored sessions in partitions within ``gap_millis`` of them.

    Sessions with no new interval nearby are too far apart to merge and pass through unchanged.
    """
    day_range = F.sequence(
        _to_epoch_day(F.col("start_ts") - gap_millis),
        _to_epoch_day(F.col("end_ts") + gap_millis),
    )
    days = [
        day for (day,) in intervals.select(F.explode(day_range)).distinct().collect()
    ]
    in_range = F.exists(
        F.lit(days).cast("array<bigint>"),
        lambda day: day.between(F.col("first_day"), F.col("last_day")),
    )
    existing_df = table.read_or_empty().filter(in_range)
    all_intervals = (
        existing_df.withColumnRenamed("plays", "count")
        .select(*intervals.columns)
        .union(intervals)
    )
    by_user = all_intervals.repartition(
        partition_count_for_rows(table.spark, all_intervals.count()), "user_id"
    )
    sessions = (
        merge_runs(by_user, "user_id", gap_millis)
        .withColumnRenamed("count", "plays")
        .withColumns(
            {
                "first_day": _to_epoch_day(F.col("start_ts")),
                "last_day": _to_epoch_day(F.col("end_ts")),
            }
        )
    )
    return PartitionUpdate(sessions, may_vacate=table.partitions_of(existing_df))


def _to_epoch_day(millis: Column) -> Column:
    return floor_div(millis, _DAY_MILLIS)
