"""Streaming event-time counts, updated whenever late plays arrive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from playmart.functions import clock
from playmart.operators.frames import filter_not_null, partition_count_for_rows
from playmart.operators.ranking import top_per_group
from playmart.plans.tracks import TRACK_KEY, look_up_tracks, track_index
from playmart.reports.charts import chart_order
from playmart.reports.measures import play_count, track_seconds
from playmart.schemas import BIGINT, DATE, DOUBLE, INT, STRING, TIMESTAMP, struct_of
from playmart.sources.deltas import DeltaLayout
from playmart.sources.scratch import materialize, staged
from playmart.sources.tables import TableLayout, WriteDistribution, StoredTable
from playmart.streaming.sinks import for_each_batch

# Trending uses 24-hour windows that slide every six hours; a slot is one slide interval.
SLOT_SECONDS = 6 * clock.HOUR
SLOTS_PER_WINDOW = 4

_HOURLY_KEY = ("hour_start", "level")
_SLOT_KEY = ("day", "slot_start", "song_id")


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


HOURLY_PLAYS = DeltaLayout(
    "hourly_plays",
    struct_of(hour_start=TIMESTAMP, level=STRING, plays=BIGINT, track_seconds=DOUBLE),
    merge=lambda counts: counts.groupBy(*_HOURLY_KEY).agg(
        *_sum_columns("plays", "track_seconds")
    ),
    sort_by="hour_start",
)
SLOT_PLAYS = DeltaLayout(
    "slot_plays",
    struct_of(day=DATE, slot_start=TIMESTAMP, song_id=STRING, plays=BIGINT),
    merge=lambda counts: counts.groupBy(*_SLOT_KEY).agg(*_sum_columns("plays")),
    sort_by="day",
)
TRENDING_SONGS = TableLayout(
    "trending_songs",
    struct_of(
        window_start=TIMESTAMP, position=INT, song_id=STRING, plays=BIGINT, day=DATE
    ),
    partition_by=("day",),
    placement=WriteDistribution.BY_FOLDER,
)


def count_hourly_plays(plays: DataFrame, root: str) -> DataStreamWriter:
    """Maintain play counts and listening time per hour and level."""

    def process_batch(batch_df: DataFrame, token: str) -> None:
        counts = batch_df.groupBy(*_HOURLY_KEY).agg(play_count(), track_seconds())
        HOURLY_PLAYS.at(batch_df.sparkSession, root).add(counts, token)

    hour_start = clock.truncate_timestamp("event_time", clock.HOUR).alias("hour_start")
    plays_with_hour = filter_not_null(plays, "ts").select(hour_start, "level", "length")
    return for_each_batch(plays_with_hour, root, HOURLY_PLAYS.name, process_batch)


def rank_trending_songs(
    plays: DataFrame, catalog: DataFrame, root: str, size: int = 10
) -> DataStreamWriter:
    """Maintain the ``size`` most played songs in each 24-hour sliding window.

    A late play can move any song into a ranking, so counts are stored for all songs. They are
    stored per slot, so each play is counted once rather than once per overlapping window.
    """
    index = materialize(track_index(catalog), "track-index")

    def process_batch(batch_df: DataFrame, token: str) -> None:
        spark = batch_df.sparkSession
        slot_table = SLOT_PLAYS.at(spark, root)
        matched_plays = look_up_tracks(batch_df, index)
        with staged(
            matched_plays.groupBy(*_SLOT_KEY).agg(play_count()), "batch"
        ) as counts:
            slot_table.add(counts, token)
            _recompute_rankings(
                TRENDING_SONGS.at(spark, root), slot_table.deltas(), counts, size
            )

    plays_with_slot = filter_not_null(plays, "ts").select(
        clock.date_of("event_time").alias("day"),
        clock.truncate_timestamp("event_time", SLOT_SECONDS).alias("slot_start"),
        "ts",
        *TRACK_KEY,
    )
    return for_each_batch(plays_with_slot, root, TRENDING_SONGS.name, process_batch)


def _recompute_rankings(
    table: StoredTable, slots: DataFrame, changed_slots: DataFrame, size: int
) -> None:
    """Recompute rankings from stored counts for each day on which an affected window starts."""
    days = [
        day
        for (day,) in _explode_windows(changed_slots).select("day").distinct().collect()
    ]
    # Windows extend past midnight, so the next day's slots are needed too.
    in_range = F.col("day").isin([*days, *(F.date_add(F.lit(day), 1) for day in days)])
    input_slots = slots.filter(in_range)
    # Even a popular song has few rows per slot, so partitioning by song doesn't cause skew. Each
    # song's windows are summed in one task, and only each window's top rows are shuffled again.
    by_song = input_slots.repartition(
        partition_count_for_rows(slots.sparkSession, input_slots.count()), "song_id"
    )
    counts = (
        _explode_windows(by_song)
        .filter(F.col("day").isin(days))
        .groupBy("day", "window_start", "song_id")
        .agg(*_sum_columns("plays"))
    )
    table.overwrite_partitions(
        top_per_group(counts, ["window_start"], chart_order(), size)
    )


def _explode_windows(slots: DataFrame) -> DataFrame:
    """Explode each slot row into one row per window, setting ``day`` to the window's start date."""

    def get_window_start(offset: int) -> Column:
        return F.timestamp_seconds(F.unix_seconds("slot_start") - offset * SLOT_SECONDS)

    window_starts = F.array(*map(get_window_start, range(SLOTS_PER_WINDOW)))
    windows = slots.withColumn("window_start", F.explode(window_starts))
    return windows.withColumn("day", clock.date_of("window_start"))
