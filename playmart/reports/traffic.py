"""Traffic reports: volume, weekly patterns, platforms, peak concurrency and error rates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions import clock
from playmart.functions.text import platform
from playmart.operators.frames import filter_not_null
from playmart.operators.joins import with_group_total
from playmart.plans.events import PAID
from playmart.reports.measures import listener_count, play_count, track_seconds
from playmart.sources.scratch import materialize

MIN_ERROR_STATUS = 400


def plays_calendar_rollup(plays: DataFrame) -> DataFrame:
    """Roll up plays, listeners and listening time by day, month and year, with a grand total.

    Plays are pre-aggregated by user and day to reduce the number of rows the rollup expands.
    """
    user_days = (
        filter_not_null(plays, "ts")
        .groupBy(clock.date_of("event_time").alias("date"), "user_id")
        .agg(
            play_count(),
            F.count_if(F.col("level") == PAID).alias("paid_plays"),
            track_seconds(),
        )
        .withColumns(
            {"year": F.year("date"), "month": F.month("date"), "day": F.day("date")}
        )
    )
    grain = F.get(
        F.lit(["day", "month", "year", "total"]), F.bit_count(F.grouping_id())
    )
    rollup = user_days.rollup("year", "month", "day").agg(
        F.sum("plays").alias("plays"),
        F.sum("paid_plays").alias("paid_plays"),
        listener_count(),
        F.sum("track_seconds").alias("track_seconds"),
        grain.alias("grain"),
    )
    return rollup.select("grain", *rollup.columns[:-1])


def listening_by_weekday_hour(plays: DataFrame) -> DataFrame:
    """Compute each subscription level's distribution of plays over the 168 hours of the week."""
    hourly_counts = (
        filter_not_null(plays, "ts")
        .groupBy(
            "level",
            F.dayofweek(clock.date_of("event_time")).alias("week_day"),
            clock.hour_of("event_time").alias("hour"),
        )
        .agg(play_count(), listener_count())
    )
    level_plays = F.sum("plays").over(Window.partitionBy("level"))
    return hourly_counts.withColumn("share", F.col("plays") / level_plays)


def plays_by_platform(plays: DataFrame) -> DataFrame:
    """Compute monthly plays and listeners per platform, with its share of the month's plays."""
    counts = (
        filter_not_null(plays, "ts")
        .groupBy(
            *clock.year_month("event_time"), platform("user_agent").alias("platform")
        )
        .agg(play_count(), listener_count())
    )
    with_totals = with_group_total(
        materialize(counts, "platforms"), ["year", "month"], "plays", "total"
    )
    return with_totals.select(
        *counts.columns, (F.col("plays") / F.col("total")).alias("share")
    )


def peak_concurrent_plays(plays: DataFrame) -> DataFrame:
    """Return each day's peak number of concurrent plays and the first second it was reached.

    Uses a sweep line: each play emits +1 at its start and -1 at its end. Plays are split at
    midnight, so each day's running sum is independent and covers at most 86,400 rows.
    """
    valid_plays = filter_not_null(plays, "ts").filter(
        (F.col("length") > 0) & (F.col("length") <= clock.DAY)
    )
    start = clock.second_of_day("event_time")
    intervals = valid_plays.select(
        clock.date_of("event_time").alias("date"),
        start.alias("start"),
        (start + F.ceil("length")).cast("int").alias("end"),
    )

    def make_delta(day_offset: int, second: Column, change: int) -> Column:
        return F.struct(
            F.date_add("date", day_offset).alias("play_date"),
            second.alias("second"),
            F.lit(change).alias("change"),
        )

    end = F.col("end")
    start_delta = make_delta(0, F.col("start"), 1)
    deltas = (
        F.when(end < clock.DAY, F.array(start_delta, make_delta(0, end, -1)))
        .when(end == clock.DAY, F.array(start_delta))
        .otherwise(
            F.array(
                start_delta,
                make_delta(1, F.lit(0), 1),
                make_delta(1, end - clock.DAY, -1),
            )
        )
    )
    deltas_by_second = intervals.select(F.inline(deltas)).groupBy("play_date", "second")
    running_window = Window.partitionBy("play_date").orderBy("second")
    concurrency = deltas_by_second.agg(F.sum("change").alias("change")).withColumn(
        "playing", F.sum("change").over(running_window)
    )
    earliest_peak = F.max_by("second", F.col("playing") * clock.DAY - F.col("second"))
    return concurrency.groupBy("play_date").agg(
        F.max("playing").alias("peak_plays"),
        clock.format_second_of_day(earliest_peak).alias("peak_time"),
    )


def page_error_rates(events: DataFrame) -> DataFrame:
    """Compute requests, errors, error rate and affected users per day and page."""
    is_error = F.col("status") >= MIN_ERROR_STATUS
    requests = F.count("status")
    errors = F.count_if(is_error)
    return (
        filter_not_null(events, "ts")
        .groupBy(clock.date_of("event_time").alias("event_date"), "page")
        .agg(
            requests.alias("requests"),
            errors.alias("errors"),
            F.try_divide(errors, requests).alias("error_rate"),
            F.count_distinct(F.when(is_error, F.col("user_id"))).alias(
                "affected_users"
            ),
        )
    )
