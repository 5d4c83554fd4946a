"""Replay a stored activity log through a streaming job, for backfills or testing."""

from collections.abc import Callable
from datetime import date
from functools import partial
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from playmart import schemas
from playmart.concurrency import run_concurrently
from playmart.sources import paths
from playmart.sources.json_files import UNLIMITED_FILE_AGE_OPTIONS
from playmart.sources.scratch import scratch_folder

NUM_DELIVERIES = 3

# Records compress so well that millions would share a row group, which only one task can read.
RECORDS_PER_FILE = 200_000


def read_activity_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream activity records from Parquet files arriving anywhere under ``landing_dir``."""
    reader = spark.readStream.schema(schemas.DELIVERED_ACTIVITY).options(
        **UNLIMITED_FILE_AGE_OPTIONS
    )
    return reader.parquet(landing_dir, recursiveFileLookup=True)


def run_available_now(writer: DataStreamWriter) -> None:
    """Resume a query from its checkpoint, process all available data, and wait for it to stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def replay(
    activity_log: DataFrame,
    build_writer: Callable[[DataFrame], DataStreamWriter],
    num_deliveries: int = NUM_DELIVERIES,
) -> None:
    """Deliver the log in consecutive ``file_date`` ranges, running the job after each one."""
    spark = activity_log.sparkSession
    days = sorted(
        day for (day,) in activity_log.select("file_date").distinct().collect()
    )
    if not days:
        return
    chunk_size = ceil(len(days) / num_deliveries)
    date_ranges = [
        days[start : start + chunk_size] for start in range(0, len(days), chunk_size)
    ]
    staging_dir = scratch_folder(spark, "deliveries")
    landing_dir = scratch_folder(spark, "inbox")

    # Write each range separately: a single partitioned write would sort every task's records first.
    def stage_delivery(date_range: list[date]) -> None:
        records = activity_log.filter(
            F.col("file_date").between(date_range[0], date_range[-1])
        )
        file_writer = records.write.option("maxRecordsPerFile", RECORDS_PER_FILE)
        file_writer.parquet(paths.join(staging_dir, str(date_range[0])))

    run_concurrently(
        spark, *(partial(stage_delivery, date_range) for date_range in date_ranges)
    )
    writer = build_writer(read_activity_stream(spark, landing_dir))
    for first_day, *_ in date_ranges:
        delivery_dir = paths.HadoopPath(spark, paths.join(staging_dir, str(first_day)))
        delivery_dir.rename(
            paths.HadoopPath(spark, paths.join(landing_dir, str(first_day)))
        )
        run_available_now(writer)
