"""Streaming ingestion into the star schema's activity tables and a deduplicated activity log."""

from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from playmart.functions import clock
from playmart.jobs.deliveries import load_files
from playmart.plans import star
from playmart.plans.events import record_key
from playmart.schemas import ACTIVITY, BIGINT, DATE, struct_of
from playmart.sources.appends import append_distinct
from playmart.sources.scratch import staged
from playmart.sources.tables import TableLayout, WriteDistribution
from playmart.streaming.sinks import for_each_batch

# Duplicates share a timestamp, so a batch is only compared against its own week partitions.
UNIQUE_EVENTS = TableLayout(
    "unique_events",
    struct_of(
        ACTIVITY,
        record_key=struct_of(high=BIGINT, low=BIGINT),
        event_date=DATE,
        week=DATE,
    ),
    partition_by=("week",),
    placement=WriteDistribution.IN_PLACE,
)


def load_activity(events: DataFrame, catalog: DataFrame, root: str) -> DataStreamWriter:
    """Incrementally load ``users``, ``time`` and ``songplay`` from a stream of events.

    Each micro-batch is loaded as a delivery, so files that were already loaded are skipped.
    """

    def process_batch(batch_df: DataFrame, token: str) -> None:
        with staged(batch_df, "batch") as staged_df:
            load_files(staged_df, catalog, root, token)

    return for_each_batch(
        events.select(*star.EVENT_COLUMNS), root, "load_activity", process_batch
    )


def deduplicate(
    activity: DataFrame, root: str, source_zone: str = clock.SOURCE_ZONE
) -> DataStreamWriter:
    """Deduplicate and store a raw activity stream, regardless of how late duplicates arrive."""
    event_time = clock.event_time("ts", source_zone)
    records = activity.select(*ACTIVITY.names).withColumns(
        {
            "record_key": record_key(),
            "event_date": clock.date_of(event_time),
            "week": clock.week_start(event_time),
        }
    )
    # Staging a batch costs more than re-reading Parquet, but less than re-parsing log files.
    should_stage = "source_file" in activity.columns

    def process_batch(batch_df: DataFrame, _token: str) -> None:
        with (
            staged(batch_df, "batch") if should_stage else nullcontext(batch_df)
        ) as incoming_df:
            append_distinct(
                UNIQUE_EVENTS.at(batch_df.sparkSession, root), incoming_df, "record_key"
            )

    return for_each_batch(records, root, UNIQUE_EVENTS.name, process_batch)
