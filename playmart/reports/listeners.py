"""Listener reports: activity, profiles, retention and conversion.

Plays are aggregated to one row per user and day or week before any per-user window is applied.
This bounds window partition size by the date range, even if one account dominates the log.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions import clock
from playmart.operators.frames import filter_not_null
from playmart.operators.joins import balanced_join
from playmart.plans.events import FREE, PAID, UPGRADE_PAGE, is_play
from playmart.reports.measures import play_count, track_seconds
from playmart.sources.scratch import materialize

ACTIVITY_SPANS = (1, 7, 28)


def active_listeners(
    plays: DataFrame, lookback_days: tuple[int, ...] = ACTIVITY_SPANS
) -> DataFrame:
    """Count exact rolling 1, 7 and 28-day listeners and new listeners for each day with plays.

    On any date, a user is counted only through their most recent active day. This turns the
    distinct counts into sums over a table of (active day, days until the user's next one).
    """
    user_days = (
        _filter_valid_events(plays)
        .select("user_id", clock.date_of("event_time").alias("date"))
        .distinct()
    )
    user_window = Window.partitionBy("user_id").orderBy("date")
    interval_days = F.least(
        F.datediff(F.lead("date").over(user_window), "date"), F.lit(max(lookback_days))
    )
    intervals = user_days.select(
        "date",
        interval_days.alias("days"),
        F.lag("date").over(user_window).isNull().alias("is_first"),
    )
    exploded_intervals = (
        intervals.groupBy("date", "days")
        .agg(F.count("*").alias("users"), F.count_if("is_first").alias("new_users"))
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("days") - 1)))
    )

    def sum_over_lookback(days: int, count_col: str, output_col: str) -> Column:
        return F.sum(F.when(F.col("age") < days, F.col(count_col))).alias(output_col)

    counts = exploded_intervals.groupBy(
        F.date_add("date", "age").alias("play_date")
    ).agg(
        *(
            sum_over_lookback(days, "users", f"listeners_{days}d")
            for days in lookback_days
        ),
        sum_over_lookback(1, "new_users", "new_listeners"),
    )
    return filter_not_null(counts, "new_listeners")


def user_listening_profile(plays: DataFrame) -> DataFrame:
    """Return each user's date range, longest streak, play volume, artist count and top artist."""
    valid_plays = _filter_valid_events(plays)
    user_days = valid_plays.groupBy(
        "user_id", clock.date_of("event_time").alias("date")
    ).agg(play_count(), track_seconds())
    # Gaps and islands: date minus row number is constant across consecutive days.
    row_num = F.row_number().over(Window.partitionBy("user_id").orderBy("date"))
    streaks = user_days.withColumn("streak", F.date_sub("date", row_num)).withColumn(
        "streak_days", F.count("*").over(Window.partitionBy("user_id", "streak"))
    )
    activity_stats = streaks.groupBy("user_id").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count("*").alias("active_days"),
        F.max("streak_days").alias("longest_streak"),
        F.sum("plays").alias("plays"),
        F.sum("track_seconds").alias("track_seconds"),
    )
    top_artist = F.min(F.struct((-F.col("count")).alias("rank"), "artist"))["artist"]
    artist_stats = (
        filter_not_null(valid_plays, "artist")
        .groupBy("user_id", "artist")
        .count()
        .groupBy("user_id")
        .agg(F.count("*").alias("artists"), top_artist.alias("top_artist"))
    )
    return activity_stats.join(artist_stats, "user_id", "left").fillna(0, ["artists"])


def cohort_retention(plays: DataFrame) -> DataFrame:
    """Compute weekly retention, with cohorts defined by the week of each user's first play."""
    user_weeks = (
        _filter_valid_events(plays)
        .select("user_id", clock.week_start("event_time").alias("week"))
        .distinct()
    )
    with_cohort = user_weeks.withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
    )
    offset = (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset")
    active_counts = with_cohort.groupBy("cohort_week", offset).agg(
        F.count("*").alias("active_users")
    )
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return active_counts.select(
        "cohort_week",
        "week_offset",
        cohort_size.alias("cohort_size"),
        "active_users",
        (F.col("active_users") / cohort_size).alias("retention"),
    )


def upgrade_conversion(events: DataFrame) -> DataFrame:
    """Build a per-user conversion funnel: first free play, upgrade page view, then paid play.

    Each step depends on the previous step's timestamp, which is joined on ``user_id`` to avoid
    sorting each user's events.
    """
    valid_events = _filter_valid_events(events)
    free_plays = valid_events.filter(is_play() & (F.col("level") == FREE))
    steps = {
        "offer_ts": valid_events.filter(F.col("page") == UPGRADE_PAGE),
        "first_paid_ts": valid_events.filter(is_play() & (F.col("level") == PAID)),
    }
    funnel = free_plays.groupBy("user_id").agg(
        F.min("ts").alias("first_free_ts"), play_count()
    )
    funnel = step_users = materialize(funnel, "funnel")
    prev_ts_col = "first_free_ts"
    for ts_col, step_events in steps.items():
        eligible_events = _join_user_timestamp(
            step_events, step_users, prev_ts_col
        ).filter(F.col("ts") >= F.col(prev_ts_col))
        step_users = materialize(
            eligible_events.groupBy("user_id").agg(F.min("ts").alias(ts_col)), "funnel"
        )
        funnel = funnel.join(step_users, "user_id", "left")
        prev_ts_col = ts_col

    pre_conversion_plays = _join_user_timestamp(
        free_plays, step_users, prev_ts_col
    ).filter(F.col("ts") < F.col(prev_ts_col))
    with_counts = funnel.join(
        pre_conversion_plays.groupBy("user_id").count(), "user_id", "left"
    )
    free_plays_before = F.when(F.isnull(prev_ts_col), F.col("plays")).otherwise(
        F.coalesce("count", F.lit(0))
    )
    return with_counts.select(
        "user_id", "first_free_ts", *steps, free_plays_before.alias("free_plays_before")
    )


def _filter_valid_events(events: DataFrame) -> DataFrame:
    return filter_not_null(events, "ts", "user_id")


def _join_user_timestamp(events: DataFrame, users: DataFrame, ts_col: str) -> DataFrame:
    return balanced_join(
        events.select("user_id", "ts"), users.select("user_id", ts_col), "user_id"
    )
