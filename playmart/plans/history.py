"""Each user's subscription level as a Type 2 slowly changing dimension."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.frames import filter_not_null
from playmart.operators.joins import balanced_join
from playmart.operators.timeline import Timeline
from playmart.sources.scratch import materialize

_USER_TIMELINE = Timeline(keys=["user_id"], ties=["level"])


def build_level_history(events: DataFrame) -> DataFrame:
    """Build one row per user and contiguous period at the same level, numbered by ``version``.

    A period is valid from its first event (inclusive) to the next period's first event (exclusive);
    the current period is open-ended. If levels share a timestamp, the maximum is used.
    """
    levels = (
        filter_not_null(events, "user_id", "ts", "level")
        .groupBy("user_id", "ts")
        .agg(F.max("level").alias("level"))
    )
    level_changed = ~F.col("level").eqNullSafe(F.col("previous.level"))
    changes = (
        _USER_TIMELINE.with_previous(levels).filter(level_changed).drop("previous")
    )
    changes = materialize(changes, "level-changes")
    periods = _USER_TIMELINE.with_next_time(changes, "valid_to_ts")
    return _USER_TIMELINE.with_position(periods, "version").select(
        "user_id",
        F.col("version").cast("int"),
        "level",
        F.col("ts").alias("valid_from_ts"),
        "valid_to_ts",
        F.col("valid_to_ts").isNull().alias("is_current"),
    )


def with_level_version(events: DataFrame, periods: DataFrame) -> DataFrame:
    """Add the ``level_version`` in effect at the time of each event, or null if there is none.

    A range join would compare each of a user's events with every period. The version equals the
    number of periods started so far, so a running total over both inputs finds it in one pass.
    """
    join_keys = ["user_id", "ts"]
    event_times = filter_not_null(events, *join_keys).select(
        *join_keys, F.lit(0).alias("begins")
    )
    start_counts = (
        event_times.union(periods.select("user_id", "valid_from_ts", F.lit(1)))
        .groupBy(*join_keys)
        .agg(F.sum("begins").alias("begins"))
    )
    running_totals = Timeline(keys=["user_id"]).with_running_total(
        start_counts, "begun", F.col("begins")
    )
    versions = running_totals.select(
        *join_keys, F.nullifzero("begun").cast("int").alias("level_version")
    )
    return balanced_join(events, versions, join_keys, "left")
