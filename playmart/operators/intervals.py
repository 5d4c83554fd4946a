"""Sessionize events into intervals split by inactivity gaps, with support for incremental merges.

An interval (or run) is a row with ``start_ts``, ``end_ts`` and ``count``, its number of events.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.numbers import floor_div


def aggregate_bucket_intervals(
    df: DataFrame, key: str, time_col: str, max_gap: int
) -> DataFrame:
    """Aggregate events into one interval per key and time bucket of width ``max_gap``.

    No gap within a bucket can exceed ``max_gap``, so a plain aggregation is enough. Each key
    yields at most one row per bucket, regardless of its event count.
    """
    buckets = df.groupBy(key, floor_div(time_col, max_gap).alias("stretch"))
    return buckets.agg(
        *_interval_columns(F.min(time_col), F.max(time_col), F.count("*"))
    ).drop("stretch")


def merge_runs(intervals: DataFrame, key: str, max_gap: int) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``max_gap`` apart."""
    window = Window.partitionBy(key).orderBy("start_ts", "end_ts")
    prev_max_end = F.max("end_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("opens", F.col("start_ts") - prev_max_end > max_gap)
        .withColumn("run", F.count_if("opens").over(window))
        .groupBy(key, "run")
        .agg(*_interval_columns(F.min("start_ts"), F.max("end_ts"), F.sum("count")))
        .drop("run")
    )


def _interval_columns(start: Column, end: Column, count: Column) -> list[Column]:
    return [start.alias("start_ts"), end.alias("end_ts"), count.alias("count")]
